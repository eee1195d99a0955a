-- uses: clean_history
SELECT date, avg(sales) AS avg_sales, avg(onpromotion) AS avg_onpromotion
FROM clean_history
GROUP BY date
