SELECT * EXCLUDE (created_at) FROM transactions_history
UNION ALL
SELECT transaction_id, user_id, cents, currency, timestamp, event_time, location, merchant_id,
    is_suspicious_rule
FROM ${first_valid_messages} ANTI JOIN transactions_history USING (transaction_id)
