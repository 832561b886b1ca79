-- Users exported before 2025-03-01 (latest each), upserted with the latest later export per user.
WITH tgt AS (SELECT * FROM brokerage_users WHERE exported_at < TIMESTAMP '2025-03-01'
             QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY exported_at DESC) = 1),
src AS (SELECT * FROM brokerage_users WHERE exported_at >= TIMESTAMP '2025-03-01'
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY exported_at DESC) = 1)
SELECT * FROM tgt WHERE user_id NOT IN (SELECT user_id FROM src) UNION ALL SELECT * FROM src
