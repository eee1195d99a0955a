-- uses: clean_history, clean_oil
WITH pairs AS (
    SELECT
        store_nbr, family, sales,
        unnest(['onpromotion', 'dcoilwtico', 'transactions']) AS driver,
        unnest([onpromotion, dcoilwtico, transactions]) AS value
    FROM clean_history
    LEFT JOIN clean_oil USING (date)
    LEFT JOIN (SELECT DISTINCT * FROM store_transactions) USING (date, store_nbr)
)
SELECT
    store_nbr, family, driver,
    count(sales + value) AS n_pairs,
    CASE WHEN n_pairs >= 3
        AND count(DISTINCT sales) FILTER (value IS NOT NULL) > 1
        AND count(DISTINCT value) FILTER (sales IS NOT NULL) > 1
    THEN corr(sales, value) END AS correlation
FROM pairs
GROUP BY store_nbr, family, driver
