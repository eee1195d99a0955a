-- uses: series_gap_fill
WITH days AS (
    SELECT *,
        row_number() OVER (PARTITION BY store_nbr, family ORDER BY date) AS t,
        (t - 1) % 365 AS phase
    FROM series_gap_fill
), phases AS (
    SELECT
        store_nbr, family, phase,
        sum(regr_sxy(sales, t)) OVER series
            / nullif(sum(regr_sxx(sales, t)) OVER series, 0) AS slope,
        avg(sales) - slope * avg(t) AS level
    FROM days
    GROUP BY store_nbr, family, phase
    WINDOW series AS (PARTITION BY store_nbr, family)
), steps AS (
    SELECT
        store_nbr, family, max(date) AS last_date, max(t) AS n_days,
        sqrt(avg(CASE WHEN sales > -1 AND slope IS NOT NULL THEN
            pow(ln(1 + sales) - ln(1 + greatest(level + slope * t, 0)), 2)
        END)) AS train_rmsle,
        unnest(range(1, 17))::INT AS step
    FROM days
    JOIN phases USING (store_nbr, family, phase)
    GROUP BY store_nbr, family
)
SELECT
    store_nbr, family, last_date + step AS date,
    level + slope * (n_days + step) AS forecast, slope, train_rmsle
FROM (SELECT *, (n_days + step - 1) % 365 AS phase FROM steps)
LEFT JOIN phases USING (store_nbr, family, phase)
