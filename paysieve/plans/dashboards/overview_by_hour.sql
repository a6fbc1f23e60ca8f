SELECT date_trunc('hour', datetime) AS hour_start, currency, count(*) AS payment_count,
    count(DISTINCT user_id) AS user_count, sum(amount) AS total_amount, max(amount) AS max_amount,
    count(*) FILTER (is_suspicious_rule) AS suspicious_count,
    coalesce(sum(amount) FILTER (is_suspicious_rule), 0) AS suspicious_amount
FROM transactions_history
GROUP BY hour_start, currency
