-- uses: clean_history
WITH days AS (
    SELECT *, coalesce(highest > 0, false) AS sold, coalesce(transactions > 0, false) AS rang
    FROM (
        SELECT store_nbr, date, sum(sales) AS amount, max(sales) AS highest
        FROM clean_history
        GROUP BY ALL
    )
    FULL JOIN (SELECT DISTINCT * FROM store_transactions) USING (store_nbr, date)
)
SELECT
    store_nbr,
    date_trunc('month', date)::DATE AS month_start,
    (count(*) FILTER (sold AND rang))::INT AS n_matched_days,
    (count(*) FILTER (sold AND NOT rang))::INT AS n_sales_only_days,
    (count(*) FILTER (rang AND NOT sold))::INT AS n_transactions_only_days,
    coalesce(sum(amount) FILTER (sold AND rang), 0) AS matched_sales,
    coalesce(sum(transactions) FILTER (sold AND rang), 0)::BIGINT AS matched_transactions,
    matched_sales / nullif(matched_transactions, 0) AS sales_per_transaction
FROM days
GROUP BY store_nbr, month_start
