-- uses: clean_history, clean_oil
SELECT
    h.*, o.dcoilwtico,
    s.city, s.state, s.type AS type_x, s.cluster,
    e.type AS type_y, e.locale, e.locale_name, e.transferred,
    t.transactions
FROM clean_history h
LEFT JOIN clean_oil o ON o.date = h.date
LEFT JOIN stores s ON s.store_nbr = h.store_nbr
LEFT JOIN holidays_events e ON e.date = h.date
LEFT JOIN store_transactions t ON t.date = h.date AND t.store_nbr = h.store_nbr
