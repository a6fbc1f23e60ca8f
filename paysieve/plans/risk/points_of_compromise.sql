WITH payments AS (
    SELECT *, min(timestamp) FILTER (verdict) OVER (PARTITION BY user_id) AS first_fraud
    FROM transactions_history LEFT JOIN ${final_verdicts} USING (transaction_id)
), merchants AS (
    SELECT merchant_id, count(DISTINCT user_id) AS user_count,
        count(DISTINCT user_id)
            FILTER (first_fraud::HUGEINT - timestamp BETWEEN 1 AND 14 * 86400000) AS victim_count
    FROM payments
    WHERE merchant_id IS NOT NULL
    GROUP BY merchant_id
)
SELECT *, victim_count / user_count AS victim_share,
    victim_share / (SELECT sum(victim_count) / sum(user_count) FROM merchants) AS lift
FROM merchants
WHERE victim_count >= 2
