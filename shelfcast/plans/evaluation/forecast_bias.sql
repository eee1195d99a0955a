-- uses: scored_forecasts
SELECT
    forecaster, family,
    count(*) AS n_rows,
    sum(sales) AS total_sales,
    sum(greatest(prediction - sales, 0)) AS surplus_units,
    sum(greatest(sales - prediction, 0)) AS shortfall_units,
    if(total_sales > 0, sum(prediction) / total_sales - 1, NULL) AS bias,
    if(total_sales > 0, sum(abs(prediction - sales)) / total_sales, NULL) AS wape
FROM scored_forecasts
WHERE square IS NOT NULL
GROUP BY forecaster, family
