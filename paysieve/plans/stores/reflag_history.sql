SELECT transaction_id, user_id, amount, is_suspicious_rule AS old_flag, amount > 50000 AS new_flag
FROM transactions_history
WHERE old_flag IS DISTINCT FROM new_flag
