WITH matches AS (
    SELECT *, unnest(generate_series(
        ceil(epoch_us(indexed_at) / 1e7)::BIGINT,
        least(floor(epoch_us(at_timestamp) / 1e7) + 6,
            (SELECT ceil(epoch_us(max(indexed_at)) / 1e7) FROM transactions_index))::BIGINT))
        AS poll
    FROM transactions_index
    WHERE is_suspicious_rule AND at_timestamp IS NOT NULL
)
SELECT make_timestamptz(poll * 10000000) AS poll_time,
    row_number() OVER (PARTITION BY poll ORDER BY at_timestamp DESC, transaction_id)::INT
        AS alert_rank,
    transaction_id, user_id, amount, at_timestamp
FROM matches
QUALIFY alert_rank <= 20
