SELECT * FROM ${screened_payments} WHERE arrival_no IS NOT NULL
