SELECT transaction_id, user_id, currency, amount, count(*) OVER earlier AS earlier_count,
    avg(amount) OVER earlier AS earlier_mean
FROM transactions_history
WHERE amount > 0
WINDOW earlier AS (
    PARTITION BY user_id, currency ORDER BY timestamp RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
)
QUALIFY earlier_count >= 5 AND amount * earlier_count > 5 * sum(amount) OVER earlier
