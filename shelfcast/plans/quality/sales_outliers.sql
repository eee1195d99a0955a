-- uses: clean_history
SELECT
    id, date, store_nbr, family, sales,
    avg(sales) OVER last_30 AS trailing_mean,
    stddev_pop(sales) OVER last_30 AS trailing_deviation,
    (sales - trailing_mean) / greatest(trailing_deviation, 1) AS score
FROM clean_history
WHERE sales IS NOT NULL
WINDOW last_30 AS (
    PARTITION BY store_nbr, family ORDER BY date, id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER last_30 = 30 AND round(abs(score), 6) > 4
