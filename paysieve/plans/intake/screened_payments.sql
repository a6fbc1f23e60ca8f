-- Parsed messages and typed records, each with its event time, flag, stored amounts and fault.
WITH payments AS (
    SELECT * FROM ${parse_messages} JOIN transaction_messages USING (msg_offset)
    UNION ALL BY NAME
    SELECT * FROM transaction_records
)
SELECT *,
    CASE WHEN timestamp // 1000 BETWEEN -62135596800 AND 253402300799
        THEN make_timestamptz(timestamp // 1000 * 1000000) END AS event_time,
    coalesce(amount > 30000, false) AS is_suspicious_rule,
    CASE WHEN abs(amount) < 1e18 THEN amount::VARCHAR::DECIMAL(20, 2) END AS cents,
    coalesce(try_cast(amount AS FLOAT), sign(amount) * 'Infinity'::FLOAT) AS single,
    CASE
        WHEN transaction_id IS NULL OR user_id IS NULL OR amount IS NULL OR currency IS NULL
            OR timestamp IS NULL THEN 'missing_field'
        WHEN NOT abs(amount) < 1e18 THEN 'bad_amount'
        WHEN length(transaction_id) > 255 OR length(location) > 255 OR length(currency) > 10
            THEN 'too_long'
    END AS fault
FROM payments
