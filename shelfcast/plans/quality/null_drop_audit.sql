-- uses: lagged_enriched_sales
SELECT
    store_nbr,
    (isodow(date) >= 6)::INT AS is_weekend,
    count(*) AS n_rows,
    count(*) - count(sales) AS n_no_sales,
    count(*) - count(onpromotion) AS n_no_onpromotion,
    count(*) - count(dcoilwtico) AS n_no_oil,
    count(*) - count(cluster) AS n_no_cluster,
    count(*) - count(transactions) AS n_no_transactions,
    count(*) - count(all_lags) AS n_no_lags,
    count(sales + onpromotion + dcoilwtico + cluster + transactions + all_lags) AS n_kept
FROM (
    SELECT *, lag_1 + lag_7 + lag_14 + rolling_mean_7 + rolling_mean_30 AS all_lags
    FROM lagged_enriched_sales
)
GROUP BY ALL
