SELECT date_trunc('hour', messages.broker_time) AS hour_start, count(*) AS message_count,
    count(*) FILTER (reason = 'empty') AS empty,
    count(*) FILTER (reason = 'unreadable') AS unreadable,
    count(*) FILTER (reason = 'missing_field') AS missing_field,
    count(*) FILTER (reason = 'bad_amount') AS bad_amount,
    count(*) FILTER (reason = 'too_long') AS too_long,
    count(reason) / count(*) AS refused_share
FROM transaction_messages AS messages LEFT JOIN ${quarantine_messages} USING (msg_offset)
GROUP BY hour_start
