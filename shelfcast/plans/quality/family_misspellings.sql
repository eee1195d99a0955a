SELECT
    family,
    first_value(family) OVER (
        PARTITION BY lower(trim(family, ' ')) ORDER BY count(*) DESC, family
    ) AS usual_spelling,
    count(*) AS n_rows,
    count(DISTINCT store_nbr) AS n_stores,
    min(date) AS first_date,
    max(date) AS last_date
FROM sales_history
GROUP BY family
QUALIFY family <> usual_spelling
