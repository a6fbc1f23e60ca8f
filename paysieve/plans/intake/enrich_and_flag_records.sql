SELECT arrival_no, transaction_id, amount, timestamp, event_time AS at_timestamp,
    event_time AS datetime, is_suspicious_rule
FROM ${screened_records}
