WITH slots AS (
    SELECT time_bucket(INTERVAL 5 SECONDS, indexed_at) AS slot, count(*) AS documents,
        count(*) FILTER (is_suspicious_rule) AS suspicious,
        bool_or(transaction_id IN (SELECT transaction_id FROM transactions_history)) AS stored
    FROM transactions_index
    GROUP BY slot
), numbered AS (
    SELECT *, count(*) FILTER (stored) OVER (ORDER BY slot) AS stretch FROM slots
)
SELECT min(slot) AS lost_from, max(slot) + INTERVAL 5 SECONDS AS lost_until, count(*) AS slots,
    sum(documents)::BIGINT AS lost_count, sum(suspicious)::BIGINT AS suspicious_count
FROM numbered
WHERE NOT stored
GROUP BY stretch
