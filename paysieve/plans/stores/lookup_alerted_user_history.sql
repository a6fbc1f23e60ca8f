SELECT transaction_id, stored.user_id, amount, currency, timestamp, is_suspicious_rule, open_alerts,
    row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, transaction_id) AS recency
FROM transactions_history AS stored
JOIN (SELECT user_id, count(*) AS open_alerts FROM ${open_alerts} GROUP BY user_id) USING (user_id)
