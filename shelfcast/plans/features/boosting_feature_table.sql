-- uses: lagged_enriched_sales, label_dictionary, calendar_features
WITH codes AS (
    SELECT column_name || '=' || value AS label, code FROM label_dictionary
), coded AS (
    SELECT
        id, e.date, store_nbr,
        (SELECT code FROM codes WHERE label = 'family=' || e.family) AS family,
        sales, onpromotion, dcoilwtico,
        (SELECT code FROM codes WHERE label = 'city=' || coalesce(e.city, 'nan')) AS city,
        (SELECT code FROM codes WHERE label = 'state=' || coalesce(e.state, 'nan')) AS state,
        (SELECT code FROM codes WHERE label = 'type_x=' || coalesce(e.type_x, 'nan')) AS type_x,
        cluster,
        (SELECT code FROM codes WHERE label = 'type_y=' || coalesce(e.type_y, 'nan')) AS type_y,
        (SELECT code FROM codes WHERE label = 'locale=' || coalesce(e.locale, 'nan')) AS locale,
        (
            SELECT code FROM codes WHERE label = 'locale_name=' || coalesce(e.locale_name, 'nan')
        ) AS locale_name,
        (e.transferred IS TRUE)::INT AS transferred,
        transactions,
        c.year, c.month, c.day, c.dayofweek, c.weekofyear, c.is_weekend,
        lag_1, lag_7, lag_14, rolling_mean_7, rolling_mean_30
    FROM lagged_enriched_sales e
    JOIN calendar_features c USING (id)
), complete AS (
    SELECT * FROM coded WHERE COLUMNS(*) IS NOT NULL
)
SELECT *, epoch(date) > (SELECT quantile_cont(epoch(date), 0.8) FROM complete) AS is_validation
FROM complete
