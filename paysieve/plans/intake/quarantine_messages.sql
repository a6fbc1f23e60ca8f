SELECT msg_offset, broker_time,
    CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN NOT readable THEN 'unreadable' ELSE fault END AS reason,
    transaction_id, octet_length(value)::INT AS value_bytes
FROM ${screened_messages}
WHERE fault IS NOT NULL
