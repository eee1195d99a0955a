-- uses: clean_oil
SELECT id, h.date, o.date AS price_date, dcoilwtico, (h.date - o.date)::INT AS age_days
FROM sales_history h
ASOF LEFT JOIN (SELECT * FROM clean_oil WHERE dcoilwtico IS NOT NULL) o ON h.date >= o.date
