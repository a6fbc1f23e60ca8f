WITH contents AS (
    SELECT *, (user_id, amount, currency, timestamp, location, merchant_id) AS content
    FROM transaction_records
), passed AS (
    SELECT * EXCLUDE (received_at, content) FROM contents
    QUALIFY transaction_id IS NULL
        OR content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY transaction_id ORDER BY arrival_no)
)
SELECT *, CASE WHEN transaction_id IS NULL THEN 1
    ELSE row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_no) END AS version
FROM passed
