SELECT *, amount > 30000 AS over_threshold,
    transaction_id IN (SELECT transaction_id FROM ${rule_velocity}) AS velocity,
    transaction_id IN (SELECT transaction_id FROM ${rule_split_payments}) AS split_payments,
    transaction_id IN (SELECT transaction_id FROM ${rule_location_change}) AS location_change,
    transaction_id IN (SELECT transaction_id FROM ${rule_amount_spike}) AS amount_spike,
    transaction_id IN (SELECT transaction_id FROM ${rule_double_charge}) AS double_charge
FROM transactions_history LEFT JOIN ${final_verdicts} USING (transaction_id)
