SELECT transaction_id, user_id, merchant_id, currency, count(*) OVER recent AS piece_count,
    sum(amount) OVER recent AS piece_total
FROM transactions_history
WHERE merchant_id IS NOT NULL AND amount > 0 AND amount <= 30000
WINDOW recent AS (
    PARTITION BY user_id, merchant_id, currency ORDER BY timestamp::HUGEINT RANGE 600000 PRECEDING
)
QUALIFY piece_total > 30000
