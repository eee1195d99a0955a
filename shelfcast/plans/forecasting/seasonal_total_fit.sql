-- uses: seasonal_total_model
SELECT date, is_inserted, total, trend, phase, slope, if(value < 0, 0, value) AS fitted
FROM seasonal_total_model
