SELECT * EXCLUDE (indexed_at), 'kept' AS outcome
FROM transactions_index ANTI JOIN transaction_records USING (transaction_id)
UNION ALL
SELECT transaction_id, user_id, single, currency, timestamp, location, merchant_id, event_time,
    event_time, is_suspicious_rule,
    CASE WHEN transaction_id IN (SELECT transaction_id FROM transactions_index)
        THEN 'replaced' ELSE 'inserted' END
FROM ${screened_records}
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_no DESC) = 1
