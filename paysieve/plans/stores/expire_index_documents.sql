WITH judged AS (
    SELECT indexed_at::DATE AS indexed_date,
        indexed_at < max(indexed_at) OVER () - INTERVAL 7 DAYS
            AND transaction_id IN (SELECT transaction_id FROM transactions_history) AS expires
    FROM transactions_index
)
SELECT indexed_date, count(*) FILTER (NOT expires) AS kept_count,
    count(*) FILTER (expires) AS expired_count
FROM judged
GROUP BY indexed_date
