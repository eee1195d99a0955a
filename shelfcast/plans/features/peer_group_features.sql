-- uses: clean_history
WITH clustered AS (
    SELECT * FROM clean_history LEFT JOIN stores USING (store_nbr)
)
SELECT
    own.id, own.date, own.store_nbr, own.family,
    count(peer.sales) AS n_peer_rows,
    avg(peer.sales) AS peer_mean_lag_1d
FROM clustered own
LEFT JOIN clustered peer
    ON peer.cluster = own.cluster AND peer.family = own.family
    AND peer.date = own.date - 1 AND peer.store_nbr <> own.store_nbr
GROUP BY ALL
