-- uses: lagged_enriched_sales
SELECT position::INT AS position, date, store_nbr, family, sales, lag_1, lag_7, lag_14
FROM lagged_enriched_sales
WHERE position <= 20
