-- uses: enriched_sales
WITH labels AS (
    SELECT coalesce(
        COLUMNS(['family', 'city', 'state', 'type_x', 'type_y', 'locale', 'locale_name']), 'nan'
    )
    FROM enriched_sales
)
SELECT
    column_name,
    value,
    (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code,
    count(*) AS n_rows
FROM (UNPIVOT labels ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name, value
