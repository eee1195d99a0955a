-- uses: latest_days
SELECT
    d.store_nbr, d.family, d.date, d.sales,
    max(p.sales) FILTER (p.date = d.date - 1) AS lag_1d,
    max(p.sales) FILTER (p.date = d.date - 7) AS lag_7d,
    max(p.sales) FILTER (p.date = d.date - 14) AS lag_14d,
    avg(p.sales) FILTER (p.date >= d.date - 7) AS mean_7d,
    avg(p.sales) AS mean_30d,
    count(p.sales)::INT AS n_30d
FROM latest_days d
LEFT JOIN latest_days p
    ON p.store_nbr = d.store_nbr AND p.family = d.family
    AND p.date BETWEEN d.date - 30 AND d.date - 1
GROUP BY ALL
