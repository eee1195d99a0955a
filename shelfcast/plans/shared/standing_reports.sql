-- uses: distinct_reports
SELECT * FROM distinct_reports
QUALIFY row_number() OVER (
    PARTITION BY store_nbr, family, date ORDER BY received_at DESC, update_id DESC
) = 1
