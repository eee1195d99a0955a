-- uses: boosting_feature_table, baseline_feature_table
SELECT
    table_name,
    quantile_cont(date - DATE '1970-01-01', 0.8) AS cutoff_day,
    count(*) FILTER (NOT is_validation) AS n_train,
    count(*) FILTER (is_validation) AS n_validation,
    max(date) FILTER (NOT is_validation) AS last_train_date,
    min(date) FILTER (is_validation) AS first_validation_date
FROM (
    SELECT 'boosting_feature_table' AS table_name, date, is_validation FROM boosting_feature_table
    UNION ALL
    SELECT 'baseline_feature_table', date, is_validation FROM baseline_feature_table
)
GROUP BY table_name
