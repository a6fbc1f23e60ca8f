SELECT transaction_id, count(DISTINCT attempt_id) AS attempts, max(sent_at) AS last_sent_at,
    last(status_code ORDER BY sent_at, attempt_id) AS last_status_code,
    last(error_text ORDER BY sent_at, attempt_id) AS last_error_text,
    transaction_id IN (SELECT transaction_id FROM transactions_index WHERE is_suspicious_rule)
        AS still_suspicious
FROM alert_deliveries
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) FILTER (status_code BETWEEN 200 AND 299) = 0
