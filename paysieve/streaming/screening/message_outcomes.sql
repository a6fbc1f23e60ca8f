-- What the history load does with each message.
SELECT msg_offset, broker_time, transaction_id,
    CASE WHEN fault IS NOT NULL THEN 'quarantined'
        WHEN transaction_id IN (SELECT transaction_id FROM transactions_history)
            OR row_number() OVER (PARTITION BY transaction_id, fault ORDER BY msg_offset) > 1
            THEN 'duplicate'
        ELSE 'stored' END AS outcome
FROM ${screened_messages}
