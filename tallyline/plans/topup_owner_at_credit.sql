-- Every RECHARGE row with the wallet's latest holder version at or before its credit.
WITH versions AS (
  SELECT ret_wallet_id, updated_at, min(retailer_id) AS retailer_id
  FROM wallet_holders GROUP BY ALL
)
SELECT l.ledger_txn_id, l.retailer_wallet_id, l.transfer_date, l.amount_transferred,
       v.retailer_id, v.updated_at AS version_at
FROM wallet_ledger l
ASOF LEFT JOIN versions v
  ON l.retailer_wallet_id = v.ret_wallet_id AND l.transfer_date >= v.updated_at
WHERE l.comments = 'RECHARGE'
