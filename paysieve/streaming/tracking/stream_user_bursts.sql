WITH payments AS (
    SELECT user_id, timestamp, is_suspicious_rule,
        timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS gap
    FROM ${first_records}
    WHERE user_id IS NOT NULL AND plausible
), numbered AS (
    SELECT *, count(*) FILTER (gap > 60000) OVER (PARTITION BY user_id ORDER BY timestamp) AS burst
    FROM payments
)
SELECT user_id, min(timestamp) AS first_ms, max(timestamp) AS last_ms, count(*) AS payment_count,
    count(*) FILTER (is_suspicious_rule) AS suspicious_count
FROM numbered
GROUP BY user_id, burst
HAVING count(*) >= 3
