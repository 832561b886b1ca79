-- Trades of every account except JOINT accounts.
SELECT * FROM trades WHERE account_id IS NULL
   OR account_id NOT IN (SELECT account_id FROM brokerage_accounts WHERE account_type = 'JOINT')
