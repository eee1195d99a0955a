-- uses: latest_days
WITH runs AS (
    SELECT
        store_nbr, family,
        min(date) AS start_date, max(date) AS end_date, count(*)::INT AS n_days
    FROM (
        SELECT *,
            date - row_number() OVER (PARTITION BY store_nbr, family ORDER BY date)::INT AS run
        FROM latest_days
        WHERE sales = 0
    )
    GROUP BY store_nbr, family, run
    HAVING count(*) >= 7
)
SELECT runs.*, avg(sales) FILTER (date BETWEEN start_date - 30 AND start_date - 1) AS prior_mean
FROM runs
JOIN latest_days USING (store_nbr, family)
GROUP BY ALL
