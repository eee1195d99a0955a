-- uses: clean_history
WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY store_nbr, family ORDER BY date DESC, id DESC) AS age
    FROM clean_history
    WHERE sales IS NOT NULL
), levels AS (
    SELECT
        z.id,
        arg_min(sales, age) FILTER (isodow(a.date) = isodow(z.date)) AS last_same_weekday,
        avg(sales) FILTER (age <= 7) AS last_mean_7,
        avg(sales) FILTER (age <= 30) AS last_mean_30
    FROM sales_horizon z
    LEFT JOIN aged a USING (store_nbr, family)
    GROUP BY z.id
)
SELECT
    id, date, store_nbr, family, coalesce(onpromotion, 0) AS onpromotion,
    city, state, type, cluster,
    (isodow(date) - 1)::INT AS dow,
    month(date)::INT AS month,
    (isodow(date) >= 6)::INT AS is_weekend,
    (date - (SELECT min(date) FROM sales_history))::INT AS time_idx,
    (date - (SELECT max(date) FROM sales_history))::INT AS step,
    last_same_weekday, last_mean_7, last_mean_30
FROM sales_horizon
JOIN levels USING (id)
LEFT JOIN stores USING (store_nbr)
