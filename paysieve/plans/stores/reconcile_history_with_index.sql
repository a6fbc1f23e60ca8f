WITH compared AS (
    SELECT h.transaction_id AS stored_id, i.transaction_id AS indexed_id, concat_ws(',',
        CASE WHEN h.user_id IS DISTINCT FROM i.user_id THEN 'user_id' END,
        CASE WHEN h.amount::VARCHAR::FLOAT IS DISTINCT FROM i.amount THEN 'amount' END,
        CASE WHEN h.currency IS DISTINCT FROM i.currency THEN 'currency' END,
        CASE WHEN h.timestamp IS DISTINCT FROM i.timestamp THEN 'timestamp' END,
        CASE WHEN h.location IS DISTINCT FROM i.location THEN 'location' END,
        CASE WHEN h.merchant_id IS DISTINCT FROM i.merchant_id THEN 'merchant_id' END,
        CASE WHEN h.is_suspicious_rule IS DISTINCT FROM i.is_suspicious_rule
            THEN 'is_suspicious_rule' END) AS names
    FROM transactions_history AS h FULL JOIN transactions_index AS i USING (transaction_id)
)
SELECT coalesce(stored_id, indexed_id) AS transaction_id,
    CASE WHEN indexed_id IS NULL THEN 'history_only' WHEN stored_id IS NULL THEN 'index_only'
        WHEN names = '' THEN 'same' ELSE 'differs' END AS status,
    CASE WHEN status = 'differs' THEN names END AS differing
FROM compared
