-- uses: boosting_feature_table
SELECT
    row_number() OVER (ORDER BY store_nbr, family, date, id) AS position,
    id, store_nbr, family, date,
    position > count(*) OVER () - ceil(count(*) OVER () / 5) AS is_holdout
FROM boosting_feature_table
