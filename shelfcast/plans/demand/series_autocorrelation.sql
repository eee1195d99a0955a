-- uses: latest_days
SELECT
    d.store_nbr, d.family, lag_days,
    count(d.sales + earlier.sales) AS n_pairs,
    CASE WHEN n_pairs >= 3
        AND count(DISTINCT d.sales) FILTER (earlier.sales IS NOT NULL) > 1
        AND count(DISTINCT earlier.sales) FILTER (d.sales IS NOT NULL) > 1
    THEN corr(d.sales, earlier.sales) END AS correlation
FROM (SELECT *, unnest([1, 7, 14, 365]) AS lag_days FROM latest_days) d
LEFT JOIN latest_days earlier
    ON earlier.store_nbr = d.store_nbr AND earlier.family = d.family
    AND earlier.date = d.date - lag_days
GROUP BY d.store_nbr, d.family, lag_days
