SELECT make_timestamptz(floor(timestamp / 60000)::BIGINT * 60000000) AS minute_start, currency,
    count(*) AS record_count, count(*) FILTER (is_suspicious_rule) AS suspicious_count,
    coalesce(sum(cents), 0) AS total_amount
FROM ${screened_records}
WHERE timestamp::HUGEINT * 1000 - epoch_us(received_at) BETWEEN -600000000 AND 60000000
GROUP BY minute_start, currency
