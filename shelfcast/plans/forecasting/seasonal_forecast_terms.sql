-- uses: seasonal_total_forecast
WITH future AS (
    SELECT date, forecast, (date - (SELECT min(date) FROM sales_history) + 1)::INT AS trend
    FROM seasonal_total_forecast
)
SELECT date, trend, phase, level, slope, forecast
FROM (SELECT *, (trend - 1) % 365 AS phase FROM future)
LEFT JOIN (SELECT DISTINCT phase, level, slope FROM seasonal_total_model) USING (phase)
