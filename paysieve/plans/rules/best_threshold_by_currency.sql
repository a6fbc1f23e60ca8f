WITH reviewed AS (
    SELECT currency, amount, verdict
    FROM transactions_history JOIN ${final_verdicts} USING (transaction_id)
), candidates AS (
    FROM reviewed
    UNION ALL
    SELECT currency, (min(amount) - 0.01)::DECIMAL(20, 2), NULL FROM reviewed GROUP BY currency
), counted AS (
    SELECT DISTINCT currency, amount AS threshold,
        count(*) FILTER (verdict) OVER above AS caught,
        count(*) FILTER (NOT verdict) OVER above AS false_alarms,
        count(*) FILTER (verdict) OVER (PARTITION BY currency ORDER BY amount) AS missed
    FROM candidates
    WINDOW above AS (PARTITION BY currency ORDER BY amount
        RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
)
SELECT *, caught / nullif(caught + false_alarms, 0) AS precision_rate,
    caught / (caught + missed) AS recall_rate,
    2 * caught / (2 * caught + false_alarms + missed) AS f1_score
FROM counted
WHERE caught + missed > 0
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY f1_score DESC, threshold DESC) = 1
