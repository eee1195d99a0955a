-- uses: scored_forecasts
SELECT
    forecaster, family,
    row_number() OVER (
        PARTITION BY forecaster, family
        ORDER BY round(log_square, 9) DESC, date, store_nbr, sales, pred_sales
    )::INT AS position,
    date, store_nbr, sales, pred_sales, log_square AS squared_log_error
FROM scored_forecasts
WHERE log_square IS NOT NULL
QUALIFY position <= 10
