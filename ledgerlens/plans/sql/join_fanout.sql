-- Trade rows and notional with and without a left join to accounts.
WITH j AS (SELECT t.notional FROM trades t LEFT JOIN brokerage_accounts a ON a.account_id = t.account_id)
SELECT (SELECT COUNT(*) FROM trades) AS base_rows, (SELECT SUM(notional) FROM trades)::DECIMAL(28,2) AS base_notional,
       (SELECT COUNT(*) FROM j) AS joined_rows, (SELECT SUM(notional) FROM j)::DECIMAL(28,2) AS joined_notional,
       (SELECT COUNT(*) FROM j) - (SELECT COUNT(*) FROM trades) AS inflated_rows
