SELECT msg_offset, transaction_id, user_id, amount, currency, timestamp, location, merchant_id,
    event_time AS at_timestamp, event_time AS datetime, is_suspicious_rule
FROM ${screened_messages}
