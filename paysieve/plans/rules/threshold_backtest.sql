WITH reviewed AS (
    SELECT amount, verdict FROM transactions_history JOIN ${final_verdicts} USING (transaction_id)
), counted AS (
    SELECT DISTINCT amount AS threshold,
        count(*) FILTER (verdict) OVER above AS caught,
        count(*) FILTER (NOT verdict) OVER above AS false_alarms,
        count(*) FILTER (verdict) OVER (ORDER BY amount) AS missed
    FROM reviewed
    WINDOW above AS (ORDER BY amount DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT *, caught / nullif(caught + false_alarms, 0) AS precision_rate,
    caught / nullif(caught + missed, 0) AS recall_rate
FROM counted
