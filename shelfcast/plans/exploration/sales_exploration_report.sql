SELECT kpi, kpi_value
FROM (
    SELECT
        count(DISTINCT store_nbr)::VARCHAR AS "Number of Stores",
        count(DISTINCT family)::VARCHAR AS "Number of Different Products",
        min(date)::VARCHAR AS "Window Start Date",
        max(date)::VARCHAR AS "Window End Date",
        (max(id)::HUGEINT + 1)::VARCHAR AS "# Rows in Training Set",
        count(DISTINCT date)::VARCHAR AS "# Date Points in Train Dataset"
    FROM sales_history
) UNPIVOT INCLUDE NULLS (kpi_value FOR kpi IN (COLUMNS(*)))
