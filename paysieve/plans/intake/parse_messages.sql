WITH members AS (
    SELECT *,
        CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN text END AS whole,
        CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR text IN ('NaN', 'Infinity', '-Infinity')
            THEN text END AS number
    FROM ${message_members}
)
SELECT msg_offset, object IS NOT NULL AS readable,
    max(text) FILTER (name = 'transaction_id') AS transaction_id,
    try_cast(max(whole) FILTER (name = 'user_id') AS INT) AS user_id,
    try_cast(max(number) FILTER (name = 'amount') AS DOUBLE) AS amount,
    max(text) FILTER (name = 'currency') AS currency,
    try_cast(max(whole) FILTER (name = 'timestamp') AS BIGINT) AS timestamp,
    max(text) FILTER (name = 'location') AS location,
    try_cast(max(whole) FILTER (name = 'merchant_id') AS INT) AS merchant_id
FROM ${message_objects} LEFT JOIN members USING (msg_offset)
GROUP BY ALL
