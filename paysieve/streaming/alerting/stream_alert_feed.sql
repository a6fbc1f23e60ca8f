SELECT 'PHÁT HIỆN GIAO DỊCH ĐÁNG NGỜ' AS title, transaction_id, user_id, amount, currency, location,
    event_time AS timestamp, 'Giao dịch vượt ngưỡng 30000.0 VND' AS reason
FROM ${screened_messages}
WHERE transaction_id IS NOT NULL AND event_time IS NOT NULL AND is_suspicious_rule
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset) = 1
