SELECT make_timestamptz((timestamp // 10000 - back) * 10000000) AS window_start,
    window_start + INTERVAL 60 SECONDS AS window_end,
    count(*) AS suspicious_count, greatest(count(*) - 20, 0) AS over_cap
FROM (
    SELECT timestamp, unnest(range(6)) AS back FROM ${first_records}
    WHERE is_suspicious_rule AND plausible
)
GROUP BY window_start
