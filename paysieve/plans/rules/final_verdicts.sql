SELECT transaction_id, last(is_fraud ORDER BY reviewed_at, review_id) AS verdict
FROM fraud_reviews
WHERE is_fraud IS NOT NULL
GROUP BY transaction_id
