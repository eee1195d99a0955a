-- uses: baseline_feature_table
WITH counted AS (
    SELECT
        family, column_name, is_validation, value,
        count(*) FILTER (NOT is_validation) OVER upto AS train_upto,
        count(*) FILTER (is_validation) OVER upto AS validation_upto
    FROM (
        UNPIVOT baseline_feature_table ON sales, onpromotion, lag7
        INTO NAME column_name VALUE value
    )
    WINDOW upto AS (PARTITION BY family, column_name ORDER BY value)
), sized AS (
    SELECT *, max(train_upto) OVER whole AS n_train, max(validation_upto) OVER whole AS n_validation
    FROM counted
    WINDOW whole AS (PARTITION BY family, column_name)
)
SELECT
    family, column_name, n_train, n_validation,
    avg(value) FILTER (NOT is_validation) AS train_mean,
    avg(value) FILTER (is_validation) AS validation_mean,
    max(abs(train_upto / n_train - validation_upto / n_validation)) AS max_share_gap
FROM sized
WHERE n_train > 0 AND n_validation > 0
GROUP BY ALL
