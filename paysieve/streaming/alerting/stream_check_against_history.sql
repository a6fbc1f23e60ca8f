SELECT r.transaction_id, user_id, count(h.transaction_id) AS known_payments,
    CASE WHEN r.merchant_id IS NOT NULL
        THEN count(*) FILTER (h.merchant_id = r.merchant_id) = 0 END AS new_merchant,
    CASE WHEN r.location IS NOT NULL
        THEN count(*) FILTER (h.location = r.location) = 0 END AS new_location,
    r.amount > (max(h.amount) FILTER (h.currency = r.currency))::VARCHAR::DOUBLE AS above_own_max
FROM ${first_records} AS r LEFT JOIN transactions_history AS h USING (user_id)
WHERE user_id IS NOT NULL AND r.is_suspicious_rule
GROUP BY r.transaction_id, user_id, r.merchant_id, r.location, r.amount
