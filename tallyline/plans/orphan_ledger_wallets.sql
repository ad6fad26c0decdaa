-- Ledger wallets with no holder row of exactly the same id.
SELECT w.retailer_wallet_id, count(*) AS movements,
       CAST(coalesce(sum(amount_transferred) FILTER (WHERE comments = 'RECHARGE'), 0) AS DECIMAL(38,2)) AS recharge_amount,
       min(transfer_date) AS first_seen, max(transfer_date) AS last_seen,
       bool_or(t.id IS NOT NULL) AS trimmed_match
FROM wallet_ledger w
LEFT JOIN (SELECT DISTINCT trim(ret_wallet_id) AS id FROM wallet_holders) t
  ON t.id = trim(w.retailer_wallet_id)
WHERE w.retailer_wallet_id NOT IN (SELECT ret_wallet_id FROM wallet_holders)
GROUP BY w.retailer_wallet_id
