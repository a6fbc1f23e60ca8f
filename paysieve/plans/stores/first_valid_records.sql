-- Each id's valid record with the lowest arrival number, as a history row.
SELECT transaction_id, user_id, cents AS amount, currency, timestamp, event_time AS datetime,
    location, merchant_id, is_suspicious_rule
FROM ${screened_records}
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_no) = 1
