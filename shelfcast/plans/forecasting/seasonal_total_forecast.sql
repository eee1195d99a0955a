-- uses: seasonal_total_fit
SELECT
    future.date,
    value + 365 * slope AS forecast,
    (
        SELECT sqrt(avg(pow(ln(1 + total) - ln(1 + fitted), 2)))
        FROM seasonal_total_fit
        WHERE total > -1
    ) AS train_rmsle
FROM (
    SELECT max(date) + unnest(range(1, 17))::INT AS date FROM sales_history HAVING count(*) > 0
) future
LEFT JOIN seasonal_total_model year_before ON year_before.date = future.date - 365
