SELECT 'history' AS store, count(*) AS row_count FROM transactions_history
UNION ALL
SELECT 'index', count(*) FROM transactions_index
