-- Transfer-grain reconciliation of 2024-01-15, each source keyed on its own id.
WITH l AS (
  SELECT unique_identification_no AS ledger_id, sum(amount_transferred) AS amt FROM wallet_ledger
  WHERE comments IN ('RECHARGE', 'LOAN_REVERSAL') AND unique_identification_no IS NOT NULL
    AND CAST(transfer_date AS DATE) = DATE '2024-01-15'
  GROUP BY 1
), g AS (
  SELECT request_id, coalesce(sum(transfer_amt), 0) AS amt, min(transfer_unique_no) AS transfer_no
  FROM collect_notifications
  WHERE status = 'CREDITED' AND request_id IS NOT NULL
    AND CAST(transfer_timestamp AS DATE) = DATE '2024-01-15'
  GROUP BY 1
), b AS (
  SELECT rrn_num AS bank_rrn, sum(amount) AS amt FROM bank_settlements
  WHERE value_date = DATE '2024-01-15' AND rrn_num IS NOT NULL GROUP BY 1
), j AS (
  SELECT l.ledger_id, g.request_id, g.transfer_no, b.bank_rrn,
         CAST(coalesce(l.amt, 0) AS DECIMAL(38,2)) AS ledger_amount,
         CAST(coalesce(g.amt, 0) AS DECIMAL(38,2)) AS gateway_amount,
         CAST(coalesce(b.amt, 0) AS DECIMAL(38,2)) AS bank_amount
  FROM l FULL JOIN g ON l.ledger_id = g.request_id FULL JOIN b ON b.bank_rrn = g.transfer_no
)
SELECT *, CASE
  WHEN ledger_id IS NOT NULL AND request_id IS NOT NULL AND bank_rrn IS NOT NULL
       AND ledger_amount = gateway_amount AND gateway_amount = bank_amount THEN 'matched'
  WHEN ledger_id IS NOT NULL AND request_id IS NOT NULL AND bank_rrn IS NOT NULL THEN 'amount_mismatch'
  WHEN ledger_id IS NOT NULL AND request_id IS NOT NULL THEN 'no_bank'
  WHEN request_id IS NOT NULL AND bank_rrn IS NOT NULL THEN 'no_ledger'
  WHEN request_id IS NOT NULL THEN 'gateway_only'
  WHEN ledger_id IS NOT NULL THEN 'ledger_only' ELSE 'bank_only' END AS status
FROM j
