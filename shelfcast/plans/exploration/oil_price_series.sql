-- uses: clean_oil
SELECT
    date,
    row_number() OVER (ORDER BY date)::INT AS position,
    dcoilwtico,
    coalesce(dcoilwtico, 0) AS price_total
FROM clean_oil
