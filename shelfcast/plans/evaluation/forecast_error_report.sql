-- uses: scored_forecasts
WITH segments AS (
    SELECT forecaster, dimension, group_value, count(*) AS n_rows, sqrt(avg(log_square)) AS rmsle
    FROM (
        SELECT *,
            unnest(['store_nbr', 'family', 'month', 'weekday_vs_weekend']) AS dimension,
            unnest([
                store_nbr::VARCHAR, family, month(date)::VARCHAR,
                if(isodow(date) >= 6, 'Weekend', 'Weekday')
            ]) AS group_value
        FROM scored_forecasts
    )
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (
        PARTITION BY forecaster, dimension ORDER BY round(rmsle, 9) DESC NULLS LAST, group_value
    )::INT AS worst_rank,
    worst_rank <= 10 AS in_worst,
    worst_rank > count(*) OVER (PARTITION BY forecaster, dimension) - 10 AS in_best
FROM segments
