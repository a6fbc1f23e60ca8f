SELECT msg_offset, transaction_id, amount, event_time,
    CASE WHEN event_time IS NULL THEN 'undated' ELSE 'late' END AS reason,
    (epoch_us(broker_time) - epoch_us(event_time)) // 1000000 AS late_seconds
FROM ${screened_messages}
WHERE transaction_id IS NOT NULL AND is_suspicious_rule
    AND (event_time IS NULL OR event_time < broker_time - INTERVAL 60 SECONDS)
