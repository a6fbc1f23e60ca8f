SELECT user_id, datetime::DATE AS event_date, count(*) AS alert_count, min(datetime) AS first_at,
    max(datetime) AS last_at, coalesce(sum(amount) FILTER (currency = 'VND'), 0) AS vnd_total,
    array_to_string(list(transaction_id ORDER BY amount DESC, transaction_id)[:5], ',') AS top_ids
FROM transactions_history
WHERE is_suspicious_rule AND datetime IS NOT NULL
GROUP BY user_id, event_date
