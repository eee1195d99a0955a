-- uses: clean_history
WITH idle AS (
    SELECT store_nbr, date, count(id) AS n_rows
    FROM (
        SELECT
            store_nbr,
            unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM sales_history
        GROUP BY store_nbr
    )
    LEFT JOIN clean_history USING (store_nbr, date)
    GROUP BY ALL
    HAVING count(*) FILTER (sales > 0) = 0
), labelled AS (
    SELECT idle.*, if(transactions > 0, 'unreported', 'closed') AS status
    FROM idle
    LEFT JOIN (SELECT DISTINCT * FROM store_transactions) USING (store_nbr, date)
)
SELECT *, count(*) OVER (PARTITION BY date, status) AS n_stores_same_status FROM labelled
