WITH payments AS (SELECT * FROM ${first_records} WHERE currency = 'VND' AND plausible)
SELECT large.transaction_id, user_id, large.amount, count(*) AS probe_count,
    max(probe.timestamp) AS last_probe_ms
FROM payments AS large JOIN payments AS probe USING (user_id)
WHERE large.is_suspicious_rule AND probe.amount > 0 AND probe.amount <= 100
    AND large.timestamp - probe.timestamp BETWEEN 1 AND 300000
GROUP BY ALL
