-- uses: clean_history
WITH filled AS (
    SELECT 'sales_history' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM clean_history
    UNION ALL BY NAME
    SELECT 'stores' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM stores
    UNION ALL BY NAME
    SELECT 'sales_with_stores' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT * FROM clean_history LEFT JOIN stores USING (store_nbr))
), layout (column_name, data_type, in_sales, in_stores) AS (
    VALUES
        ('id', 'bigint', 0, NULL),
        ('date', 'date', 1, NULL),
        ('store_nbr', 'bigint', 2, 0),
        ('family', 'string', 3, NULL),
        ('sales', 'double', 4, NULL),
        ('onpromotion', 'int', 5, NULL),
        ('city', 'string', 6, 1),
        ('state', 'string', 7, 2),
        ('type', 'string', 8, 3),
        ('cluster', 'int', 9, 4)
)
SELECT
    table_name,
    column_name,
    if(table_name = 'stores', in_stores, in_sales) AS position,
    data_type,
    n_rows,
    n_filled
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled
)
JOIN layout USING (column_name)
