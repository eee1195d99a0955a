-- Every store with sales or plans, and each event that applies to it.
SELECT DISTINCT store_nbr, e.date, e.locale
FROM (SELECT store_nbr FROM sales_history UNION SELECT store_nbr FROM sales_horizon)
LEFT JOIN stores s USING (store_nbr)
JOIN holidays_events e
    ON e.locale = 'National'
    OR e.locale = 'Regional' AND lower(trim(e.locale_name, ' ')) = lower(trim(s.state, ' '))
    OR e.locale = 'Local' AND lower(trim(e.locale_name, ' ')) = lower(trim(s.city, ' '))
WHERE e.transferred IS NOT TRUE
