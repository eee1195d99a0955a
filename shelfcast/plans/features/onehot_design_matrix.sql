-- uses: baseline_feature_table
WITH cells AS (
    SELECT id, is_validation, unnest([
        (0, store_nbr, NULL), (1, NULL, family), (2, NULL, city), (3, NULL, state),
        (4, NULL, type), (5, cluster, NULL), (6, dow, NULL), (7, month, NULL)
    ]::STRUCT(block INT, number BIGINT, text VARCHAR)[], recursive := true)
    FROM baseline_feature_table
), slots AS (
    SELECT *, (4 + row_number() OVER (ORDER BY block, number, text))::INT AS slot
    FROM (SELECT DISTINCT block, number, text FROM cells WHERE NOT is_validation)
)
SELECT
    id, is_validation,
    (SELECT max(slot) + 1 FROM slots) AS n_slots,
    max(slot) FILTER (c.block = 0) AS slot_store_nbr,
    max(slot) FILTER (c.block = 1) AS slot_family,
    max(slot) FILTER (c.block = 2) AS slot_city,
    max(slot) FILTER (c.block = 3) AS slot_state,
    max(slot) FILTER (c.block = 4) AS slot_type,
    max(slot) FILTER (c.block = 5) AS slot_cluster,
    max(slot) FILTER (c.block = 6) AS slot_dow,
    max(slot) FILTER (c.block = 7) AS slot_month
FROM cells c
LEFT JOIN slots s
    ON s.block = c.block
    AND s.number IS NOT DISTINCT FROM c.number
    AND s.text IS NOT DISTINCT FROM c.text
GROUP BY id, is_validation
