-- Trades whose account is NULL or unknown.
SELECT trade_id, account_id FROM trades t
WHERE account_id IS NULL OR NOT EXISTS (SELECT 1 FROM brokerage_accounts a WHERE a.account_id = t.account_id)
