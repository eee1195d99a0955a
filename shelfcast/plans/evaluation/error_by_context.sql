-- uses: scored_forecasts, latest_days
SELECT
    forecaster, context, coalesce(label, 'nan') AS group_value,
    count(*) AS n_rows, sqrt(avg(square)) AS rmse, sqrt(avg(log_square)) AS rmsle
FROM (
    SELECT
        forecaster, square, log_square,
        unnest(['type', 'cluster', 'promotion', 'event']) AS context,
        unnest([
            type,
            cluster::VARCHAR,
            CASE WHEN onpromotion > 0 THEN 'yes' WHEN onpromotion <= 0 THEN 'no' END,
            if(date IN (SELECT date FROM holidays_events), 'yes', 'no')
        ]) AS label
    FROM scored_forecasts
    LEFT JOIN latest_days USING (date, store_nbr, family)
    LEFT JOIN stores USING (store_nbr)
    WHERE log_square IS NOT NULL
)
GROUP BY ALL
