-- uses: clean_history
WITH folds AS (
    SELECT
        family, min(date) AS first_date,
        (SELECT max(date) FROM sales_history) - unnest([16, 32, 48]) AS origin
    FROM sales_history
    GROUP BY family
), days AS (
    SELECT
        family, origin, date,
        date - first_date + 1 AS t,
        (date - first_date) % 365 AS phase,
        coalesce(sum(sales), 0) AS total
    FROM (
        SELECT *, unnest(generate_series(first_date, origin + 16, INTERVAL 1 DAY))::DATE AS date
        FROM folds
        WHERE origin - first_date >= 365
    )
    LEFT JOIN clean_history USING (family, date)
    GROUP BY family, origin, first_date, date
), phases AS (
    SELECT
        family, origin, phase,
        sum(count(*)) OVER fold AS n_train_days,
        sum(regr_sxy(total, t)) OVER fold / sum(regr_sxx(total, t)) OVER fold AS slope,
        avg(total) - slope * avg(t) AS level
    FROM days
    WHERE date <= origin
    GROUP BY family, origin, phase
    WINDOW fold AS (PARTITION BY family, origin)
), predicted AS (
    SELECT *, greatest(level + slope * t, 0) AS prediction
    FROM days
    JOIN phases USING (family, origin, phase)
    WHERE date > origin
)
SELECT
    family, origin, n_train_days::INT AS n_train_days,
    sqrt(avg(pow(total - prediction, 2))) AS rmse,
    sqrt(avg(CASE WHEN total > -1 THEN pow(ln(1 + total) - ln(1 + prediction), 2) END)) AS rmsle
FROM predicted
GROUP BY ALL
