WITH found AS (
    SELECT merchant_id, amount,
        CASE
            WHEN timestamp IS NULL THEN 'undated'
            WHEN abs(timestamp::HUGEINT - millis) <= 60000 THEN 'on_time'
            WHEN abs(timestamp::HUGEINT - seconds) <= 30 * 86400 THEN 'in_seconds'
            WHEN abs(floor(timestamp / 1e6) - seconds) <= 30 * 86400 THEN 'in_microseconds'
            WHEN timestamp < millis THEN 'late'
            ELSE 'ahead'
        END AS finding
    FROM (
        SELECT *, floor(epoch_us(received_at) / 1e3)::BIGINT AS millis,
            floor(millis / 1e3)::BIGINT AS seconds
        FROM transaction_records
    )
)
SELECT merchant_id, count(*) AS record_count,
    count(*) FILTER (finding = 'on_time') AS on_time,
    count(*) FILTER (finding = 'late') AS late,
    count(*) FILTER (finding = 'ahead') AS ahead,
    count(*) FILTER (finding = 'in_seconds') AS in_seconds,
    count(*) FILTER (finding = 'in_microseconds') AS in_microseconds,
    count(*) FILTER (finding = 'undated') AS undated,
    count(*) FILTER (finding <> 'on_time' AND amount > 30000) AS misdated_suspicious
FROM found
GROUP BY merchant_id
