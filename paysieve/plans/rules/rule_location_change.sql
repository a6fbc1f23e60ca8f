WITH placed AS (
    SELECT *, trim(lower(nfc_normalize(location)), ' ') AS town FROM transactions_history
)
SELECT transaction_id, user_id, location, lag(transaction_id) OVER in_time AS previous_id,
    lag(location) OVER in_time AS previous_location,
    try_cast(timestamp::HUGEINT - lag(timestamp) OVER in_time AS BIGINT) AS gap_ms
FROM placed
WHERE town <> ''
WINDOW in_time AS (PARTITION BY user_id ORDER BY timestamp, transaction_id)
QUALIFY town <> lag(town) OVER in_time AND gap_ms <= 600000
