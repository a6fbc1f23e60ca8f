SELECT arrival_no, transaction_id,
    coalesce(amount > 30000, false) AS over_threshold,
    coalesce(currency <> 'VND', false) AS foreign_currency,
    coalesce(timestamp::HUGEINT * 1000 > epoch_us(received_at) + 60000000, false) AS future_stamp,
    CASE WHEN over_threshold THEN 'over_threshold' WHEN foreign_currency THEN 'foreign_currency'
        WHEN future_stamp THEN 'future_stamp' END AS first_rule,
    first_rule IS NOT NULL AS is_suspicious
FROM transaction_records
