SELECT * EXCLUDE (created_at), false AS is_new FROM transactions_history
UNION ALL
SELECT *, true FROM ${first_valid_records} ANTI JOIN transactions_history USING (transaction_id)
