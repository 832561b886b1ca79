-- Users exported before 2025-03-01 plus every later row of a user not seen before.
WITH tgt AS (SELECT * FROM brokerage_users WHERE exported_at < TIMESTAMP '2025-03-01'),
src AS (SELECT * FROM brokerage_users WHERE exported_at >= TIMESTAMP '2025-03-01')
SELECT * FROM tgt UNION ALL SELECT * FROM src WHERE user_id NOT IN (SELECT user_id FROM tgt)
