WITH finite AS (
    SELECT sales FROM sales_history WHERE isfinite(sales)
), span AS (
    SELECT
        if(min(sales) = max(sales), 0.5, 0) AS margin,
        min(sales) - margin AS low,
        max(sales) + margin AS high
    FROM finite
    HAVING count(*) > 0
), bins AS (
    SELECT
        bin,
        low + bin * (high - low) / 50 AS lower_edge,
        if(bin = 49, high, low + (bin + 1) * (high - low) / 50) AS upper_edge
    FROM (SELECT low, high, unnest(range(50))::INT AS bin FROM span)
)
SELECT bin, lower_edge, upper_edge, count(sales) AS n_rows
FROM bins
LEFT JOIN finite ON sales >= lower_edge AND (sales < upper_edge OR bin = 49)
GROUP BY ALL
