-- Each non-null id's first record; `plausible` says whether it is stamped in 1970 to 9998.
SELECT *, timestamp >= 0 AND timestamp < epoch_ms(TIMESTAMP '9999-01-01') AS plausible
FROM ${screened_records}
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_no) = 1
