-- uses: baseline_feature_table
SELECT
    family,
    count(*) AS n_rows,
    sqrt(avg(CASE WHEN sales > -1 THEN pow(ln(1 + sales) - ln(1 + greatest(roll7, 0)), 2) END))
        AS rmsle,
    row_number() OVER (ORDER BY round(rmsle, 9) DESC NULLS LAST, family)::INT AS worst_rank
FROM baseline_feature_table
WHERE is_validation
GROUP BY family
