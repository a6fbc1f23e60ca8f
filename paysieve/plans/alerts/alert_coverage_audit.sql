SELECT transaction_id, count(DISTINCT attempt_id) AS attempts,
    count(DISTINCT attempt_id) FILTER (status_code BETWEEN 200 AND 299) AS successes,
    min(sent_at) FILTER (status_code BETWEEN 200 AND 299) AS first_success_at,
    CASE WHEN attempts = 0 THEN 'never_sent' WHEN successes = 0 THEN 'failed'
        WHEN successes = 1 THEN 'once' ELSE 'repeated' END AS status,
    coalesce(at_timestamp < indexed_at - INTERVAL 60 SECONDS, true) AS outside_lookback
FROM transactions_index LEFT JOIN alert_deliveries USING (transaction_id)
WHERE is_suspicious_rule
GROUP BY transaction_id, outside_lookback
