(SELECT 'history' AS store, transaction_id, user_id, amount::VARCHAR::DOUBLE AS amount, currency,
    timestamp, datetime, location, merchant_id, is_suspicious_rule
FROM transactions_history ORDER BY transaction_id LIMIT 5)
UNION ALL
(SELECT 'index', transaction_id, user_id, amount::DOUBLE, currency, timestamp, datetime, location,
    merchant_id, is_suspicious_rule
FROM transactions_index ORDER BY transaction_id LIMIT 5)
