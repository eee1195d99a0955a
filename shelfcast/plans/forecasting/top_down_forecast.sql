-- uses: seasonal_total_forecast
WITH weights AS (
    SELECT store_nbr, family, sum(sales) AS weight
    FROM clean_history
    WHERE sales > 0 AND date > (SELECT max(date) - 30 FROM sales_history)
    GROUP BY ALL
), shares AS (
    SELECT
        date, store_nbr, family,
        coalesce(weight / sum(weight) OVER (PARTITION BY date), 0) AS share
    FROM (SELECT DISTINCT date, store_nbr, family FROM sales_horizon)
    LEFT JOIN weights USING (store_nbr, family)
)
SELECT id, date, store_nbr, family, share, share * if(forecast < 0, 0, forecast) AS pred_sales
FROM sales_horizon
JOIN shares USING (date, store_nbr, family)
LEFT JOIN seasonal_total_forecast USING (date)
