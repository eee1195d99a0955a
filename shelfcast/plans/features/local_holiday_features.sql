-- uses: store_events
SELECT
    store_nbr, d.date,
    count(*) FILTER (e.date = d.date AND locale = 'National') > 0 AS is_national,
    count(*) FILTER (e.date = d.date AND locale = 'Regional') > 0 AS is_regional,
    count(*) FILTER (e.date = d.date AND locale = 'Local') > 0 AS is_local,
    (min(d.date - e.date) FILTER (e.date <= d.date))::INT AS days_since_event,
    (min(e.date - d.date) FILTER (e.date >= d.date))::INT AS days_until_event
FROM (SELECT store_nbr, date FROM sales_history UNION SELECT store_nbr, date FROM sales_horizon) d
LEFT JOIN store_events e USING (store_nbr)
GROUP BY store_nbr, d.date
