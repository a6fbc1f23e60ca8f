WITH running AS (
    SELECT user_id, event_time::DATE AS event_date, transaction_id, arrival_no,
        sum(cents) OVER so_far AS running_total, count(*) OVER so_far AS payment_count
    FROM ${first_records}
    WHERE user_id IS NOT NULL AND currency = 'VND' AND amount > 0 AND amount < 1e18 AND plausible
    WINDOW so_far AS (PARTITION BY user_id, event_time::DATE ORDER BY arrival_no)
)
SELECT * FROM running
WHERE running_total > 100000
QUALIFY row_number() OVER (PARTITION BY user_id, event_date ORDER BY arrival_no) = 1
