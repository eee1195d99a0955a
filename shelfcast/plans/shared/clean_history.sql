SELECT * REPLACE (if(isnan(sales), NULL, sales) AS sales) FROM sales_history
