-- uses: latest_days
WITH origins AS (
    SELECT store_nbr, family, date AS origin
    FROM (SELECT *, max(date) OVER () - date AS age FROM latest_days)
    WHERE age > 0 AND age % 16 = 0
), weeks AS (
    SELECT store_nbr, family, origin, list(sales ORDER BY date) AS week
    FROM origins
    JOIN latest_days USING (store_nbr, family)
    WHERE date BETWEEN origin - 6 AND origin
    GROUP BY ALL
    HAVING count(sales) = 7
), predicted AS (
    SELECT
        sales,
        (date - origin)::INT AS step,
        unnest(['last_value', 'same_weekday', 'mean_7']) AS method,
        greatest(unnest([week[7], week[(step - 1) % 7 + 1], list_avg(week)]), 0) AS prediction
    FROM weeks
    JOIN latest_days USING (store_nbr, family)
    WHERE date BETWEEN origin + 1 AND origin + 16 AND sales > -1
)
SELECT
    method, step, count(*) AS n_scored,
    sqrt(avg(pow(sales - prediction, 2))) AS rmse,
    sqrt(avg(pow(ln(1 + sales) - ln(1 + prediction), 2))) AS rmsle
FROM predicted
GROUP BY ALL
