SELECT
    CASE WHEN grouping(location) = 0 AND grouping(event_date) = 0 THEN 'location_day'
        WHEN grouping(location) = 0 THEN 'location'
        WHEN grouping(event_date) = 0 THEN 'day' ELSE 'all' END AS grain,
    location, event_date, count(*) AS payment_count,
    count(*) FILTER (is_suspicious_rule) AS suspicious_count,
    count(DISTINCT user_id) AS user_count, count(DISTINCT merchant_id) AS merchant_count
FROM (SELECT *, at_timestamp::DATE AS event_date FROM transactions_index)
GROUP BY CUBE (location, event_date)
HAVING count(*) > 0
