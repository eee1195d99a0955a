-- uses: latest_days
WITH weighted AS (
    SELECT *,
        pow(0.9, count(sales) OVER newest_first - 1) AS day_weight,
        pow(0.9, count(*) FILTER (sales > 0) OVER newest_first - 1) AS sale_weight
    FROM latest_days
    WINDOW newest_first AS (PARTITION BY store_nbr, family ORDER BY date DESC)
)
SELECT
    store_nbr, family,
    ((SELECT max(date) FROM sales_history) - max(date) FILTER (sales > 0))::INT AS days_since_sale,
    weighted_avg((sales > 0)::DOUBLE, day_weight) AS sale_probability,
    weighted_avg(if(sales > 0, sales, NULL), sale_weight) AS sale_size,
    coalesce(sale_probability * sale_size, 0) AS daily_forecast
FROM weighted
GROUP BY store_nbr, family
