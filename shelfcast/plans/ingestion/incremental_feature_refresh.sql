-- uses: rebuilt_features
SELECT f.*
FROM rebuilt_features f
SEMI JOIN sales_updates u ON u.store_nbr = f.store_nbr AND u.family = f.family AND u.date <= f.date
