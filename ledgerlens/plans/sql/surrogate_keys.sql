-- Account keys: accounts opened before 2022 first, the rest after, each in id order.
WITH a AS (SELECT account_id, bool_or(opened_date < DATE '2022-01-01') AS old FROM brokerage_accounts GROUP BY 1)
SELECT account_id, row_number() OVER (ORDER BY NOT old, account_id) AS account_key FROM a
