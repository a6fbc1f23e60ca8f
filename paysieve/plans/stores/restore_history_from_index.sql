WITH lost AS (
    SELECT *, CASE
        WHEN user_id IS NULL OR amount IS NULL OR currency IS NULL OR timestamp IS NULL
            OR NOT abs(amount::DOUBLE) < 1e18
            OR user_id NOT BETWEEN -2147483648 AND 2147483647
            OR merchant_id NOT BETWEEN -2147483648 AND 2147483647
            OR length(transaction_id) > 255 OR length(location) > 255 OR length(currency) > 10
            THEN 'invalid'
        WHEN abs(amount) >= 131072 THEN 'cents_lost'
        ELSE 'restored' END AS outcome
    FROM transactions_index ANTI JOIN transactions_history USING (transaction_id)
), restored AS (
    SELECT transaction_id, user_id::INT AS user_id,
        amount::DOUBLE::VARCHAR::DECIMAL(20, 2) AS amount, currency, timestamp,
        CASE WHEN timestamp // 1000 BETWEEN -62135596800 AND 253402300799
            THEN make_timestamptz(timestamp // 1000 * 1000000) END AS datetime,
        location, merchant_id::INT AS merchant_id,
        coalesce(is_suspicious_rule, lost.amount > 30000) AS is_suspicious_rule
    FROM lost
    WHERE outcome = 'restored'
)
SELECT transaction_id, outcome, restored.* EXCLUDE (transaction_id)
FROM lost LEFT JOIN restored USING (transaction_id)
