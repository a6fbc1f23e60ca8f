WITH hours AS (
    SELECT merchant_id, date_trunc('hour', datetime) AS hour_start, count(*) AS payment_count
    FROM transactions_history
    WHERE merchant_id IS NOT NULL AND datetime IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    sum(payment_count) OVER (PARTITION BY hour_start) * (
        (coalesce(sum(payment_count) OVER own_week, 0) + 1)
        / (coalesce(sum(payment_count) OVER whole_week, 0) + 1)) AS expected_count
FROM hours
WINDOW own_week AS (PARTITION BY merchant_id ORDER BY epoch(hour_start)
        RANGE BETWEEN 168 * 3600 PRECEDING AND 3600 PRECEDING),
    whole_week AS (ORDER BY epoch(hour_start) RANGE BETWEEN 168 * 3600 PRECEDING AND 3600 PRECEDING)
QUALIFY payment_count >= 5 AND payment_count > expected_count * 5
