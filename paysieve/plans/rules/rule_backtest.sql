WITH rules AS (
    SELECT unnest(['over_threshold', 'velocity', 'split_payments', 'location_change',
        'amount_spike', 'double_charge', 'any']) AS rule, generate_subscripts(range(7), 1) AS place
), judged AS (
    SELECT verdict, over_threshold, generate_subscripts(range(7), 1) AS place,
        unnest([over_threshold, velocity, split_payments, location_change, amount_spike,
            double_charge, greatest(over_threshold, velocity, split_payments, location_change,
            amount_spike, double_charge)]) AS fires
    FROM ${fired_rules}
)
SELECT rule, count(*) FILTER (fires) AS flagged, count(*) FILTER (fires AND verdict) AS caught,
    count(*) FILTER (fires AND NOT verdict) AS false_alarms,
    count(*) FILTER (fires AND verdict AND NOT over_threshold) AS caught_under_threshold,
    caught / nullif(caught + false_alarms, 0) AS precision_rate,
    caught / nullif(count(*) FILTER (verdict), 0) AS recall_rate
FROM rules LEFT JOIN judged USING (place)
GROUP BY rule
