SELECT transaction_id, count(*) AS copies,
    count(DISTINCT (user_id, amount, currency, timestamp, location, merchant_id)) AS versions,
    min(arrival_no) AS first_arrival_no, max(arrival_no) AS last_arrival_no,
    first(amount ORDER BY arrival_no) AS first_amount,
    last(amount ORDER BY arrival_no) AS last_amount,
    coalesce(first_amount > 30000, false) <> coalesce(last_amount > 30000, false) AS flag_differs
FROM transaction_records
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
