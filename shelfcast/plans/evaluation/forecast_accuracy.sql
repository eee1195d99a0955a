-- uses: scored_forecasts
SELECT
    forecaster,
    count(*) AS n_rows,
    count(*) - count(square) AS n_missing,
    count(square) FILTER (sales <= -1) AS n_out_of_range,
    sqrt(avg(pow(sales - pred_sales, 2))) AS raw_rmse,
    sqrt(avg(square)) AS rmse,
    sqrt(avg(log_square)) AS rmsle
FROM scored_forecasts
GROUP BY forecaster
