-- uses: enriched_sales
SELECT *, row_number() OVER (ORDER BY n_rows DESC, transferred)::INT AS position
FROM (
    SELECT (transferred IS TRUE)::INT AS transferred, count(*) AS n_rows
    FROM enriched_sales
    GROUP BY 1
)
