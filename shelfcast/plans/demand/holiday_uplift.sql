-- uses: latest_days, store_events
WITH scopes AS (
    SELECT
        store_nbr, date,
        arg_min(locale, list_position(['National', 'Regional', 'Local'], locale)) AS scope
    FROM store_events
    GROUP BY ALL
)
SELECT
    d.family, s.scope,
    count(*) AS n_pairs,
    sum(d.sales) AS event_sales,
    sum(base.sales) AS base_sales,
    if(base_sales > 0, event_sales / base_sales, NULL) AS sales_ratio
FROM latest_days d
JOIN scopes s ON s.store_nbr = d.store_nbr AND s.date = d.date
JOIN latest_days base
    ON base.store_nbr = d.store_nbr AND base.family = d.family AND base.date = d.date - 7
ANTI JOIN scopes earlier ON earlier.store_nbr = base.store_nbr AND earlier.date = base.date
WHERE d.sales IS NOT NULL AND base.sales IS NOT NULL
GROUP BY d.family, s.scope
