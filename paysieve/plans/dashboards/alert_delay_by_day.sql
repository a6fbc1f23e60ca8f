WITH days AS (
    SELECT at_timestamp::DATE AS event_date, count(*) AS suspicious_count,
        count(first_success_at) AS delivered_count, list_sort(list(
            epoch_ms(date_trunc('millisecond', first_success_at))
                - epoch_ms(date_trunc('millisecond', at_timestamp))
        ) FILTER (first_success_at IS NOT NULL)) AS delays
    FROM ${alert_coverage_audit} JOIN transactions_index USING (transaction_id)
    WHERE at_timestamp IS NOT NULL
    GROUP BY event_date
)
SELECT event_date, suspicious_count, delivered_count,
    delays[(50 * delivered_count + 99) // 100] AS p50_ms,
    delays[(95 * delivered_count + 99) // 100] AS p95_ms,
    delays[delivered_count] AS max_ms
FROM days
