SELECT * FROM ${screened_messages}
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset DESC) = 1
