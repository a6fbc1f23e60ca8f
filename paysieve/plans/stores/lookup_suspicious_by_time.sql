SELECT * FROM transactions_history
WHERE is_suspicious_rule
    AND datetime >= '2025-10-20 00:00:00+00' AND datetime < '2025-10-27 00:00:00+00'
