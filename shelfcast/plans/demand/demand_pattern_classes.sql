-- uses: latest_days
WITH series AS (
    SELECT
        store_nbr, family,
        count(sales) AS n_days,
        count(*) FILTER (sales > 0) AS n_selling_days,
        n_days / nullif(n_selling_days, 0) AS demand_interval,
        var_pop(sales) FILTER (sales > 0) / pow(avg(sales) FILTER (sales > 0), 2)
            AS squared_variation
    FROM latest_days
    GROUP BY store_nbr, family
)
SELECT *,
    CASE
        WHEN n_selling_days = 0 THEN 'no_sales'
        WHEN round(demand_interval, 6) >= 1.32
            THEN if(round(squared_variation, 6) >= 0.49, 'lumpy', 'intermittent')
        ELSE if(round(squared_variation, 6) >= 0.49, 'erratic', 'smooth')
    END AS pattern
FROM series
