SELECT transaction_id, i.single AS index_amount, i.timestamp AS index_timestamp,
    i.is_suspicious_rule AS index_suspicious, h.cents AS history_amount,
    h.timestamp AS history_timestamp, h.is_suspicious_rule AS history_suspicious
FROM ${last_messages} AS i LEFT JOIN ${first_valid_messages} AS h USING (transaction_id)
