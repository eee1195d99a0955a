-- uses: clean_history
WITH cells AS (
    SELECT family, calendar_field, field_value, count(*) AS n_rows, avg(sales) AS mean_sales
    FROM (
        SELECT *,
            unnest(['dayofweek', 'day', 'weekofyear', 'month']) AS calendar_field,
            unnest([isodow(date) - 1, day(date), week(date), month(date)])::INT AS field_value
        FROM clean_history
        WHERE sales IS NOT NULL
    )
    GROUP BY ALL
)
SELECT cells.*, if(overall > 0, mean_sales / overall, NULL) AS seasonal_index
FROM cells
JOIN (SELECT family, avg(sales) AS overall FROM clean_history GROUP BY family) USING (family)
