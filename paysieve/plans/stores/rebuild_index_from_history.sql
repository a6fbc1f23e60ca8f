SELECT transaction_id, user_id::BIGINT AS user_id, stored.amount::VARCHAR::FLOAT AS amount,
    currency,
    timestamp, location, merchant_id::BIGINT AS merchant_id,
    CASE WHEN timestamp // 1000 BETWEEN -62135596800 AND 253402300799
        THEN make_timestamptz(timestamp // 1000 * 1000000) END AS at_timestamp,
    at_timestamp AS datetime,
    coalesce(is_suspicious_rule, stored.amount > 30000) AS is_suspicious_rule
FROM transactions_history AS stored
