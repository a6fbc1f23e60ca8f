SELECT arrival_no, transaction_id, setting_id, coalesce(s.threshold, 30000) AS threshold,
    coalesce(amount > coalesce(s.threshold, 30000), false) AS is_suspicious_rule
FROM transaction_records AS r
LEFT JOIN threshold_settings AS s
    ON s.currency = r.currency AND valid_from <= received_at AND NOT isnan(s.threshold)
QUALIFY row_number() OVER (PARTITION BY arrival_no ORDER BY valid_from DESC, setting_id DESC) = 1
