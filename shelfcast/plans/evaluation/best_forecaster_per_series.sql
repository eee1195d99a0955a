-- uses: scored_forecasts
WITH days AS (
    SELECT store_nbr, family, date, forecaster, avg(log_square) AS error
    FROM scored_forecasts
    WHERE log_square IS NOT NULL
    GROUP BY ALL
), shared_days AS (
    SELECT *, count(DISTINCT forecaster) OVER (PARTITION BY store_nbr, family) AS n_forecasters
    FROM days
    QUALIFY count(*) OVER (PARTITION BY store_nbr, family, date) = n_forecasters
), scores AS (
    SELECT
        store_nbr, family, n_forecasters, forecaster,
        count(*) AS n_days, sqrt(avg(error)) AS score
    FROM shared_days
    GROUP BY ALL
)
SELECT
    store_nbr, family, n_forecasters::INT AS n_forecasters, n_days::INT AS n_days,
    list(forecaster ORDER BY round(score, 9), forecaster)[1] AS best_forecaster,
    list(score ORDER BY round(score, 9), forecaster)[1] AS best_rmsle,
    list(score ORDER BY round(score, 9), forecaster)[2] AS runner_up_rmsle
FROM scores
GROUP BY ALL
