SELECT date, coalesce(sum(transactions), 0)::BIGINT AS total_transactions
FROM store_transactions
GROUP BY date
