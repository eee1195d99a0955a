-- uses: scored_forecasts
WITH weights AS (
    SELECT forecaster, family, 1 / greatest(avg(square), 0.000001) AS weight
    FROM scored_forecasts
    WHERE square IS NOT NULL AND date <= (SELECT max(date) - 16 FROM past_forecasts)
    GROUP BY ALL
), opinions AS (
    SELECT forecaster, date, store_nbr, family, avg(prediction) AS opinion
    FROM scored_forecasts
    WHERE prediction IS NOT NULL AND date > (SELECT max(date) - 16 FROM past_forecasts)
    GROUP BY ALL
)
SELECT
    date, store_nbr, family,
    count(*)::INT AS n_forecasters,
    sum(weight * opinion) / sum(weight) AS blended_sales
FROM opinions
JOIN weights USING (forecaster, family)
GROUP BY ALL
