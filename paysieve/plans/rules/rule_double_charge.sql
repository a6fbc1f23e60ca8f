SELECT transaction_id, user_id, merchant_id, amount, lag(transaction_id) OVER alike AS previous_id,
    try_cast(timestamp::HUGEINT - lag(timestamp) OVER alike AS BIGINT) AS gap_ms
FROM transactions_history
WHERE merchant_id IS NOT NULL AND amount > 0
WINDOW alike AS (
    PARTITION BY user_id, merchant_id, amount, currency ORDER BY timestamp, transaction_id
)
QUALIFY gap_ms <= 60000
