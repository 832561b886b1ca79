-- Accounts with a known user, keyed in account order, with user keys in user order.
WITH u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_key FROM (SELECT DISTINCT user_id FROM brokerage_users)),
a AS (SELECT DISTINCT * FROM brokerage_accounts),
k AS (SELECT a.*, u.user_key FROM a JOIN u USING (user_id))
SELECT row_number() OVER (ORDER BY account_id) AS account_key, account_id, user_key, account_type, opening_balance, opened_date FROM k
