-- uses: clean_history
WITH placed AS (
    SELECT
        coalesce(state, 'nan') AS state,
        coalesce(city, 'nan') AS city,
        store_nbr,
        date_trunc('month', date)::DATE AS month_start,
        sales
    FROM clean_history
    LEFT JOIN stores USING (store_nbr)
), totals AS (
    SELECT
        CASE grouping(state, city, store_nbr)
            WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'chain'
        END AS level,
        state, city, store_nbr, month_start,
        count(DISTINCT store_nbr) AS n_stores,
        coalesce(sum(sales), 0) AS total_sales
    FROM placed
    GROUP BY month_start, ROLLUP (state, city, store_nbr)
)
SELECT this.*, earlier.total_sales AS prior_year_sales
FROM totals this
LEFT JOIN totals earlier
    ON earlier.month_start = this.month_start - INTERVAL 12 MONTH
    AND earlier.state IS NOT DISTINCT FROM this.state
    AND earlier.city IS NOT DISTINCT FROM this.city
    AND earlier.store_nbr IS NOT DISTINCT FROM this.store_nbr
