-- uses: scored_forecasts
WITH residuals AS (
    SELECT
        forecaster, family, sales - prediction AS residual,
        date > (SELECT max(date) - 16 FROM past_forecasts) AS is_test
    FROM scored_forecasts
    WHERE square IS NOT NULL
), bands AS (
    SELECT
        forecaster, family, count(*) AS n_calibration,
        list(residual ORDER BY residual)[ceil(count(*) / 20)::BIGINT] AS low_residual,
        list(residual ORDER BY residual)[ceil(19 * count(*) / 20)::BIGINT] AS high_residual
    FROM residuals
    WHERE NOT is_test
    GROUP BY ALL
)
SELECT
    bands.*,
    count(residual) AS n_test,
    avg((residual BETWEEN low_residual AND high_residual)::INT) AS coverage
FROM bands
LEFT JOIN (SELECT * FROM residuals WHERE is_test) USING (forecaster, family)
GROUP BY ALL
