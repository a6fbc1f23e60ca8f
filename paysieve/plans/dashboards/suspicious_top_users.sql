WITH user_days AS (
    SELECT datetime::DATE AS event_date, user_id, count(*) AS payment_count,
        count(*) FILTER (is_suspicious_rule) AS suspicious_count,
        coalesce(sum(amount) FILTER (is_suspicious_rule AND currency = 'VND'), 0) AS suspicious_vnd
    FROM transactions_history
    WHERE datetime IS NOT NULL
    GROUP BY event_date, user_id
)
SELECT event_date,
    row_number() OVER (
        PARTITION BY event_date ORDER BY suspicious_count DESC, suspicious_vnd DESC, user_id
    )::INT AS user_rank,
    user_id, payment_count, suspicious_count, suspicious_vnd
FROM user_days
WHERE suspicious_count > 0
QUALIFY user_rank <= 20
