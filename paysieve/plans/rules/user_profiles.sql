WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, location) AS times_there
    FROM transactions_history
)
SELECT user_id, count(*) AS payment_count, count(*) FILTER (is_suspicious_rule) AS suspicious_count,
    count(DISTINCT merchant_id) AS merchant_count, min(datetime) AS first_seen,
    max(datetime) AS last_seen, coalesce(sum(amount) FILTER (currency = 'VND'), 0) AS vnd_total,
    list_extract(
        list(amount ORDER BY amount) FILTER (currency = 'VND'),
        (count(*) FILTER (currency = 'VND') + 1) // 2) AS vnd_median,
    first(location ORDER BY times_there DESC, location) FILTER (location IS NOT NULL)
        AS usual_location
FROM visits
GROUP BY user_id
