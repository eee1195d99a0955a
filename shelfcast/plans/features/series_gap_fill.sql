-- uses: latest_days
SELECT store_nbr, family, date, coalesce(sales, 0) AS sales, id IS NULL AS is_inserted
FROM (
    SELECT
        store_nbr, family,
        unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM sales_history
    GROUP BY store_nbr, family
)
LEFT JOIN latest_days USING (store_nbr, family, date)
