SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS attempts,
    count(*) FILTER (status_code BETWEEN 200 AND 299) AS succeeded,
    count(*) FILTER (status_code NOT BETWEEN 200 AND 299) AS rejected,
    count(*) FILTER (status_code IS NULL) AS unanswered,
    count(DISTINCT transaction_id) AS alerted_ids,
    (rejected + unanswered) / attempts AS failure_share
FROM (SELECT DISTINCT * FROM alert_deliveries)
GROUP BY hour_start
