SELECT
    id, date,
    year(date)::INT AS year,
    month(date)::INT AS month,
    day(date)::INT AS day,
    (isodow(date) - 1)::INT AS dayofweek,
    week(date)::INT AS weekofyear,
    (isodow(date) >= 6)::INT AS is_weekend,
    if(isodow(date) >= 6, 'Weekend', 'Weekday') AS weekday_vs_weekend,
    (date - min(date) OVER ())::INT AS time_idx
FROM sales_history
