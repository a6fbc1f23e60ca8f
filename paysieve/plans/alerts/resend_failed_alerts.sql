-- Without a receiver, no call is made.
SELECT transaction_id, NULL::INT AS status_code, false AS delivered
FROM ${webhook_retry_queue}
WHERE still_suspicious
