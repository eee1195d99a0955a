SELECT type, count(*) AS n_stores, row_number() OVER (ORDER BY count(*) DESC, type)::INT AS position
FROM stores
WHERE type IS NOT NULL
GROUP BY type
