SELECT merchant_id, count(*) AS payment_count,
    count(*) FILTER (is_suspicious_rule) AS suspicious_count,
    count(DISTINCT user_id) FILTER (is_suspicious_rule) AS suspicious_users,
    suspicious_count / payment_count AS suspicious_share,
    suspicious_share / (
        SELECT nullif(count(*) FILTER (is_suspicious_rule), 0) / count(*) FROM transactions_history
    ) AS lift
FROM transactions_history
GROUP BY merchant_id
