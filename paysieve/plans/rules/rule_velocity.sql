SELECT transaction_id, user_id, timestamp,
    count(*) OVER (PARTITION BY user_id ORDER BY timestamp::HUGEINT RANGE 60000 PRECEDING)
        AS payments_in_minute
FROM transactions_history
QUALIFY payments_in_minute >= 5
