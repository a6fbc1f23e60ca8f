SELECT * FROM ${screened_messages}
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY msg_offset) = 1
