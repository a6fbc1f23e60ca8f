WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT transaction_id, user_id, received_at,
        CASE WHEN user_id IS NULL THEN 1
            ELSE row_number() OVER (PARTITION BY user_id ORDER BY arrival_no) END AS turn
    FROM ${first_records}
    WHERE is_suspicious_rule
), walk AS (
    SELECT *, transaction_id AS sent_id, received_at AS sent_at FROM alerts WHERE turn = 1
    UNION ALL
    SELECT alerts.*,
        if(alerts.received_at >= sent_at + INTERVAL 600 SECONDS, alerts.transaction_id, sent_id),
        if(alerts.received_at >= sent_at + INTERVAL 600 SECONDS, alerts.received_at, sent_at)
    FROM walk JOIN alerts ON alerts.user_id = walk.user_id AND alerts.turn = walk.turn + 1
)
SELECT transaction_id, user_id, received_at, sent_id = transaction_id AS sent,
    nullif(sent_id, transaction_id) AS covered_by
FROM walk
