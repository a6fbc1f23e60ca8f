WITH writes AS (
    SELECT 'history' AS store, created_at AS written, datetime AS happened FROM transactions_history
    UNION ALL
    SELECT 'index', indexed_at, at_timestamp FROM transactions_index
), hours AS (
    SELECT store, date_trunc('hour', written) AS hour_start, count(*) AS row_count, list_sort(list(
        epoch_ms(date_trunc('millisecond', written)) - epoch_ms(date_trunc('millisecond', happened))
    )) AS delays
    FROM writes
    WHERE written IS NOT NULL AND happened IS NOT NULL
    GROUP BY store, hour_start
)
SELECT store, hour_start, row_count,
    delays[(50 * row_count + 99) // 100] AS p50_ms,
    delays[(95 * row_count + 99) // 100] AS p95_ms,
    delays[(99 * row_count + 99) // 100] AS p99_ms,
    delays[row_count] AS max_ms,
    len(list_filter(delays, lambda delay: delay > 60000)) AS over_minute
FROM hours
