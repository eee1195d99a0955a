-- uses: clean_history
SELECT * FROM clean_history
QUALIFY row_number() OVER (PARTITION BY store_nbr, family, date ORDER BY id DESC) = 1
