SELECT time_bucket(INTERVAL 5 SECONDS, broker_time) AS interval_start, count(*) AS received,
    count(*) FILTER (outcome = 'quarantined') AS refused,
    count(*) FILTER (outcome = 'stored') AS written,
    count(*) FILTER (outcome = 'duplicate') AS duplicates
FROM ${message_outcomes}
GROUP BY interval_start
