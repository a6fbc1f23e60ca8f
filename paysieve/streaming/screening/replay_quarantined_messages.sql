-- Fractions are told from whole numbers as doubles, which is exact up to 15 digits.
WITH numbers AS (
    SELECT msg_offset, name, text::DOUBLE AS number,
        CASE WHEN regexp_full_match(text, '-?\d+') THEN try_cast(text AS BIGINT)
            WHEN number = floor(number) THEN try_cast(number AS BIGINT) END AS whole
    FROM ${message_members}
    WHERE regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
), repaired AS (
    SELECT msg_offset, transaction_id, currency, location,
        try_cast(max(whole) FILTER (name = 'user_id') AS INT) AS user_id,
        max(number) FILTER (name = 'amount') AS amount,
        max(whole) FILTER (name = 'timestamp') AS timestamp,
        try_cast(max(whole) FILTER (name = 'merchant_id') AS INT) AS merchant_id
    FROM ${screened_messages} LEFT JOIN numbers USING (msg_offset)
    WHERE fault IS NOT NULL
    GROUP BY msg_offset, transaction_id, currency, location
), valid AS (
    FROM repaired
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL AND abs(amount) < 1e18
        AND length(transaction_id) <= 255 AND length(currency) <= 10
        AND coalesce(length(location), 0) <= 255
), stored AS (
    SELECT msg_offset, user_id, amount::VARCHAR::DECIMAL(20, 2) AS amount, timestamp, merchant_id,
        valid.amount > 30000 AS is_suspicious_rule
    FROM valid ANTI JOIN ${stream_to_history} USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset) = 1
)
SELECT msg_offset, transaction_id,
    CASE WHEN stored.user_id IS NOT NULL THEN 'stored'
        WHEN msg_offset IN (SELECT msg_offset FROM valid) THEN 'duplicate'
        ELSE 'refused' END AS outcome,
    stored.* EXCLUDE (msg_offset)
FROM repaired LEFT JOIN stored USING (msg_offset)
