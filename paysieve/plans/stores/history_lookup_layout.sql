SELECT datetime::DATE AS event_date, count(*) AS row_count,
    count(*) FILTER (is_suspicious_rule) AS suspicious_count, count(DISTINCT user_id) AS user_count,
    min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM transactions_history
GROUP BY event_date
