SELECT 'PHÁT HIỆN GIAO DỊCH ĐÁNG NGỜ' AS title, transaction_id, user_id, amount, currency, location,
    at_timestamp AS timestamp, 'Giao dịch vượt ngưỡng 30000.0 VND' AS reason
FROM ${open_alerts}
ORDER BY at_timestamp DESC, transaction_id
LIMIT 20
