SELECT * EXCLUDE (indexed_at)
FROM transactions_index ANTI JOIN ${last_messages} USING (transaction_id)
UNION ALL
SELECT transaction_id, user_id, single, currency, timestamp, location, merchant_id, event_time,
    event_time, is_suspicious_rule
FROM ${last_messages}
