-- uses: clean_history
SELECT
    store_nbr, family,
    count(*) FILTER (onpromotion > 0) AS n_promoted,
    count(*) FILTER (onpromotion <= 0) AS n_plain,
    avg(sales) FILTER (onpromotion > 0) AS promoted_mean,
    avg(sales) FILTER (onpromotion <= 0) AS plain_mean,
    if(plain_mean > 0, promoted_mean / plain_mean, NULL) AS sales_ratio,
    if(count(DISTINCT onpromotion) > 1, regr_slope(sales, onpromotion), NULL) AS sales_per_item
FROM clean_history
WHERE sales IS NOT NULL AND onpromotion IS NOT NULL
GROUP BY store_nbr, family
