-- uses: clean_history
WITH young AS (
    SELECT *
    FROM sales_horizon z
    LEFT JOIN stores USING (store_nbr)
    WHERE 30 > (
        SELECT count(*) FROM sales_history h WHERE h.store_nbr = z.store_nbr AND h.family = z.family
    )
), recent AS (
    SELECT *
    FROM clean_history
    LEFT JOIN stores USING (store_nbr)
    WHERE sales IS NOT NULL AND date > (SELECT max(date) - 30 FROM sales_history)
), peers AS (
    SELECT
        y.id, y.date, y.store_nbr, y.family,
        count(sales) FILTER (r.cluster = y.cluster) AS n_in_cluster,
        avg(sales) FILTER (r.cluster = y.cluster) AS mean_in_cluster,
        count(sales) AS n_anywhere,
        avg(sales) AS mean_anywhere
    FROM young y
    LEFT JOIN recent r
        ON r.family = y.family AND isodow(r.date) = isodow(y.date) AND r.store_nbr <> y.store_nbr
    GROUP BY ALL
)
SELECT
    id, date, store_nbr, family,
    CASE WHEN n_in_cluster > 0 THEN 'cluster' WHEN n_anywhere > 0 THEN 'family' ELSE 'none' END
        AS basis,
    if(n_in_cluster > 0, n_in_cluster, n_anywhere) AS n_peer_rows,
    greatest(coalesce(mean_in_cluster, mean_anywhere), 0) AS pred_sales
FROM peers
