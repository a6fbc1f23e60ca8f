SELECT transaction_id, user_id, amount, currency,
    over_threshold::INT + velocity::INT + split_payments::INT + location_change::INT
        + amount_spike::INT + double_charge::INT AS rule_count,
    concat_ws(',', if(over_threshold, 'over_threshold', NULL), if(velocity, 'velocity', NULL),
        if(split_payments, 'split_payments', NULL), if(location_change, 'location_change', NULL),
        if(amount_spike, 'amount_spike', NULL), if(double_charge, 'double_charge', NULL)) AS rules
FROM ${fired_rules}
WHERE verdict IS NULL AND rule_count >= 2
