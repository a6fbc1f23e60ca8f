SELECT msg_offset, transaction_id, outcome, coalesce(
    transaction_id IN (SELECT transaction_id FROM transactions_history)
        OR bool_or(outcome = 'stored') OVER (PARTITION BY transaction_id),
    false)::BIGINT AS history_rows
FROM ${message_outcomes}
