WITH payments AS (
    SELECT transaction_id, true AS stored, amount, currency, datetime, is_suspicious_rule
    FROM transactions_history
    UNION ALL
    SELECT transaction_id, true,
        CASE WHEN abs(amount::DOUBLE) < 1e18 THEN amount::DOUBLE::VARCHAR::DECIMAL(20, 2) END,
        currency, datetime, is_suspicious_rule
    FROM transactions_index ANTI JOIN transactions_history USING (transaction_id)
), frauds AS (
    SELECT *,
        EXISTS (FROM alert_deliveries d WHERE d.transaction_id = v.transaction_id) AS tried,
        EXISTS (FROM alert_deliveries d WHERE d.transaction_id = v.transaction_id
            AND status_code BETWEEN 200 AND 299) AS arrived
    FROM ${final_verdicts} v LEFT JOIN payments USING (transaction_id)
    WHERE verdict AND transaction_id IS NOT NULL
)
SELECT datetime::DATE AS event_date, count(*) AS fraud_count,
    count(*) FILTER (NOT tried AND stored IS NULL) AS not_stored,
    count(*) FILTER (NOT tried AND stored AND is_suspicious_rule IS NOT TRUE) AS unflagged,
    count(*) FILTER (NOT tried AND is_suspicious_rule) AS never_sent,
    count(*) FILTER (tried AND NOT arrived) AS failed,
    count(*) FILTER (arrived) AS delivered,
    coalesce(sum(amount) FILTER (NOT arrived AND currency = 'VND'), 0) AS unalerted_vnd
FROM frauds
GROUP BY event_date
