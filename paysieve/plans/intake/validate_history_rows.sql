SELECT arrival_no, transaction_id, cents AS stored_amount,
    concat_ws(',',
        CASE WHEN transaction_id IS NULL OR length(transaction_id) > 255 THEN 'transaction_id' END,
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN cents IS NULL THEN 'amount' END,
        CASE WHEN currency IS NULL OR length(currency) > 10 THEN 'currency' END,
        CASE WHEN timestamp IS NULL THEN 'timestamp' END,
        CASE WHEN length(location) > 255 THEN 'location' END) AS faults,
    fault IS NULL AS is_valid
FROM ${screened_records}
