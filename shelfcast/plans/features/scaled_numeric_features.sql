-- uses: baseline_feature_table
WITH numbers AS (
    SELECT id, is_validation, name, value
    FROM (
        UNPIVOT baseline_feature_table ON onpromotion, lag7, roll7, is_weekend, time_idx
        INTO NAME name VALUE value
    )
), learned AS (
    SELECT name, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM numbers
    WHERE NOT is_validation
    GROUP BY name
), scaled AS (
    SELECT id, is_validation, 'z_' || name AS name, (value - mean) / deviation AS z
    FROM numbers
    JOIN learned USING (name)
)
PIVOT scaled ON name IN ('z_onpromotion', 'z_lag7', 'z_roll7', 'z_is_weekend', 'z_time_idx')
USING any_value(z)
