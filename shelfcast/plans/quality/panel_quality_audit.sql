-- uses: clean_history
WITH arrivals AS (
    SELECT *, date < max(date) OVER (PARTITION BY store_nbr, family ORDER BY id) AS is_late
    FROM clean_history
), days AS (
    SELECT
        store_nbr, family, date,
        count(*) AS n_rows,
        count(DISTINCT sales) AS n_values,
        count(*) FILTER (is_late) AS n_late,
        count(*) FILTER (sales IS NULL) AS n_null,
        count(*) FILTER (sales < 0) AS n_negative,
        date - lag(date) OVER (PARTITION BY store_nbr, family ORDER BY date) - 1 AS gap
    FROM arrivals
    GROUP BY store_nbr, family, date
)
SELECT
    store_nbr, family, min(date) AS first_date, max(date) AS last_date,
    sum(days.n_rows)::BIGINT AS n_rows,
    count(*) FILTER (days.n_rows > 1) AS n_repeated_dates,
    count(*) FILTER (n_values > 1) AS n_conflicting_dates,
    max(date) - min(date) + 1 - count(*) AS n_missing_days,
    coalesce(max(gap), 0)::INT AS longest_gap,
    sum(n_late)::BIGINT AS n_late_rows,
    sum(n_null)::BIGINT AS n_null_sales,
    sum(n_negative)::BIGINT AS n_negative_sales,
    store_nbr IN (SELECT store_nbr FROM stores) AS store_known
FROM days
GROUP BY store_nbr, family
