-- uses: clean_history
WITH days AS (
    SELECT
        date,
        count(id) = 0 AS is_inserted,
        coalesce(sum(sales), 0) AS total,
        row_number() OVER (ORDER BY date)::INT AS trend,
        (trend - 1) % 365 AS phase
    FROM (
        SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM sales_history
    )
    LEFT JOIN clean_history USING (date)
    GROUP BY date
), phases AS (
    SELECT
        phase,
        sum(regr_sxy(total, trend)) OVER ()
            / nullif(sum(regr_sxx(total, trend)) OVER (), 0) AS slope,
        avg(total) - slope * avg(trend) AS level
    FROM days
    GROUP BY phase
)
SELECT *, level + slope * trend AS value FROM days JOIN phases USING (phase)
