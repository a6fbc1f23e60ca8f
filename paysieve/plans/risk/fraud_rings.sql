WITH RECURSIVE links AS (
    SELECT user_id, merchant_id
    FROM transactions_history JOIN ${final_verdicts} USING (transaction_id)
    WHERE verdict AND merchant_id IS NOT NULL
), reach AS (
    SELECT user_id, user_id AS other FROM links
    UNION
    SELECT reach.user_id, onward.user_id
    FROM reach
    JOIN links ON links.user_id = reach.other
    JOIN links AS onward USING (merchant_id)
), ringed AS (
    SELECT * FROM links
    JOIN (SELECT user_id, min(other) AS ring_id FROM reach GROUP BY user_id) USING (user_id)
), members AS (
    SELECT 'user' AS member_type, user_id AS member_id, ring_id FROM ringed
    UNION
    SELECT 'merchant', merchant_id, ring_id FROM ringed
)
SELECT * FROM members JOIN (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users,
        count(DISTINCT merchant_id) AS ring_merchants, count(*) AS ring_payments
    FROM ringed
    GROUP BY ring_id
) USING (ring_id)
