WITH cleaned AS (
    SELECT * REPLACE (
        if(isnan(sales), NULL, sales) AS sales,
        if(isnan(pred_sales), NULL, pred_sales) AS pred_sales
    )
    FROM past_forecasts
), clipped AS (
    SELECT *, CASE WHEN pred_sales < 0 THEN 0 ELSE pred_sales END AS prediction FROM cleaned
)
SELECT *,
    pow(sales - prediction, 2) AS square,
    CASE WHEN sales > -1 THEN pow(ln(1 + sales) - ln(1 + prediction), 2) END AS log_square
FROM clipped
