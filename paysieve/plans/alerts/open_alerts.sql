-- The documents that a check at the index's last write matches.
SELECT * FROM transactions_index
WHERE is_suspicious_rule
    AND at_timestamp >= (SELECT max(indexed_at) FROM transactions_index) - INTERVAL 60 SECONDS
