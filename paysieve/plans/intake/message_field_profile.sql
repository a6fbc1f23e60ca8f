SELECT name AS field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    name IN ('transaction_id', 'user_id', 'amount', 'currency', 'timestamp', 'location',
        'merchant_id') AS in_schema
FROM ${message_members}
GROUP BY ALL
