SELECT threshold::BIGINT AS threshold,
    (SELECT count(*) FROM transactions_history WHERE amount > threshold) AS flagged,
    (SELECT count(DISTINCT user_id) FROM transactions_history WHERE amount > threshold)
        AS flagged_users,
    (SELECT avg((amount > threshold)::INT) FROM transactions_history) AS flagged_share,
    (SELECT coalesce(max(flagged_in_minute), 0) FROM (
        SELECT count(*) AS flagged_in_minute FROM transactions_history
        WHERE amount > threshold AND datetime IS NOT NULL
        GROUP BY date_trunc('minute', datetime)
    )) AS peak_per_minute
FROM unnest([10000, 20000, 30000, 50000, 100000, 500000, 1000000, 5000000, 20000000])
    AS candidates (threshold)
