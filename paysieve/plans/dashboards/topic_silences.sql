WITH neighbours AS (
    SELECT lag(broker_time) OVER (ORDER BY broker_time) AS silent_from, broker_time AS silent_until
    FROM transaction_messages
)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000 AS silent_ms, (
    SELECT count(*) FROM transaction_messages
    WHERE broker_time >= silent_until AND broker_time < silent_until + INTERVAL 60 SECONDS
) AS catch_up_messages
FROM neighbours
WHERE silent_until > silent_from + INTERVAL 60 SECONDS
