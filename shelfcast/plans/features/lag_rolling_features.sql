-- uses: clean_history
SELECT
    id, date, store_nbr, family, sales,
    lag(sales, 1) OVER series AS lag_1,
    lag(sales, 7) OVER series AS lag_7,
    lag(sales, 14) OVER series AS lag_14,
    if(count(sales) OVER last_7 = 7, avg(sales) OVER last_7, NULL) AS rolling_mean_7,
    if(count(sales) OVER last_30 = 30, avg(sales) OVER last_30, NULL) AS rolling_mean_30
FROM clean_history
WINDOW
    series AS (PARTITION BY store_nbr, family ORDER BY date, id),
    last_7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    last_30 AS (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
