-- uses: scored_forecasts
SELECT
    forecaster, date, store_nbr, family, sales, pred_sales,
    log_square AS clipped_squared_log_error
FROM scored_forecasts
WHERE pred_sales < 0
