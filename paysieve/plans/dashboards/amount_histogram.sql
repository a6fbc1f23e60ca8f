SELECT currency,
    (amount - amount % 5000 + CASE WHEN amount % 5000 > 0 THEN 5000 ELSE 0 END)::BIGINT
        AS bucket_top,
    count(*) AS payment_count, sum(amount) AS total_amount,
    (sum(count(*)) OVER (PARTITION BY currency ORDER BY bucket_top DESC) - count(*))
        / sum(count(*)) OVER (PARTITION BY currency) AS share_above
FROM transactions_history
GROUP BY currency, bucket_top
