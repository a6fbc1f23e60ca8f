SELECT * FROM ${screened_payments} WHERE msg_offset IS NOT NULL
