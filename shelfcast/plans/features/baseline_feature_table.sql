-- uses: lag_rolling_features, calendar_features
WITH complete AS (
    SELECT
        id, l.date, l.store_nbr, l.family, s.city, s.state, s.type, s.cluster,
        c.dayofweek AS dow, c.month, h.onpromotion,
        l.lag_7 AS lag7, l.rolling_mean_7 AS roll7, c.is_weekend, c.time_idx, l.sales
    FROM lag_rolling_features l
    JOIN calendar_features c USING (id)
    JOIN sales_history h USING (id)
    LEFT JOIN stores s ON s.store_nbr = l.store_nbr
    WHERE l.lag_7 + l.rolling_mean_7 + l.sales + h.onpromotion IS NOT NULL
)
SELECT *, epoch(date) > (SELECT quantile_cont(epoch(date), 0.8) FROM complete) AS is_validation
FROM complete
