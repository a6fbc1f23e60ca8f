WITH bands AS (
    SELECT lag(top, 1, '-Infinity'::DOUBLE) OVER (ORDER BY top) AS bottom, top
    FROM unnest([0, 100, 1e3, 3e3, 1e4, 3e4, 1e5, 3e5, 1e6, 1e7, 'Infinity'::DOUBLE]) AS tops(top)
), usual AS (
    SELECT currency, top, count(*) AS history_count,
        (count(*) FILTER (amount > bottom AND amount <= top) + 0.5) / (count(*) + 5.5) AS share
    FROM transactions_history, bands
    GROUP BY currency, top
), seen AS (
    SELECT received_at::DATE AS received_date, currency, top, count(*) AS record_count,
        count(*) FILTER (amount > bottom AND amount <= top) AS in_band
    FROM transaction_records, bands
    WHERE isfinite(amount)
    GROUP BY received_date, currency, top
), shares AS (
    SELECT *, (in_band + 50 * share) / (record_count + 50) AS found
    FROM seen LEFT JOIN usual USING (currency, top)
), days AS (
    SELECT received_date, currency, record_count, coalesce(max(history_count), 0) AS history_count,
        round(sum((found - share) * ln(found / share)), 6) AS psi
    FROM shares
    GROUP BY received_date, currency, record_count
)
SELECT *, CASE WHEN least(record_count, history_count) < 100 THEN 'too_few'
    WHEN psi <= 0.1 THEN 'stable' WHEN psi <= 0.25 THEN 'shifting' ELSE 'drifted' END AS finding
FROM days
