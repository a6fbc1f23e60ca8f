WITH hours AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(indexed_at)), max(indexed_at), INTERVAL 1 HOUR)) AS hour_start
    FROM transactions_index
), counted AS (
    SELECT hour_start, count(transaction_id) AS payment_count,
        count(*) FILTER (is_suspicious_rule) AS suspicious_count
    FROM hours LEFT JOIN transactions_index ON date_trunc('hour', indexed_at) = hour_start
    GROUP BY hour_start
)
SELECT *, (sum(suspicious_count) OVER last_day)::BIGINT AS suspicious_24h,
    sum(suspicious_count) OVER last_day / nullif(sum(payment_count) OVER last_day, 0) AS share_24h
FROM counted
WINDOW last_day AS (ORDER BY hour_start ROWS 23 PRECEDING)
