-- uses: latest_days, standing_reports
SELECT
    date, store_nbr, family,
    if(update_id IS NULL, d.sales, r.sales) AS sales,
    if(update_id IS NULL, d.onpromotion, r.onpromotion) AS onpromotion,
    CASE WHEN update_id IS NULL THEN 'kept' WHEN id IS NULL THEN 'inserted' ELSE 'updated' END
        AS row_state
FROM latest_days d
FULL JOIN standing_reports r USING (date, store_nbr, family)
WHERE withdrawn IS NOT TRUE
