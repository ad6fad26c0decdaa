-- Reconciliation outcomes per date and status, 2024-01-01 .. 2024-03-31.
WITH l AS (
  SELECT CAST(transfer_date AS DATE) AS d, unique_identification_no AS ledger_id,
         sum(amount_transferred) AS amt FROM wallet_ledger
  WHERE comments IN ('RECHARGE', 'LOAN_REVERSAL') AND unique_identification_no IS NOT NULL
    AND CAST(transfer_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  GROUP BY 1, 2
), g AS (
  SELECT CAST(transfer_timestamp AS DATE) AS d, request_id, coalesce(sum(transfer_amt), 0) AS amt,
         min(transfer_unique_no) AS transfer_no
  FROM collect_notifications
  WHERE status = 'CREDITED' AND request_id IS NOT NULL
    AND CAST(transfer_timestamp AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  GROUP BY 1, 2
), b AS (
  SELECT value_date AS d, rrn_num AS bank_rrn, sum(amount) AS amt FROM bank_settlements
  WHERE value_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' AND rrn_num IS NOT NULL
  GROUP BY 1, 2
), j AS (
  SELECT coalesce(g.d, l.d, b.d) AS business_date, l.ledger_id, g.request_id, b.bank_rrn,
         CAST(coalesce(l.amt, 0) AS DECIMAL(38,2)) AS la, CAST(coalesce(g.amt, 0) AS DECIMAL(38,2)) AS ga,
         CAST(coalesce(b.amt, 0) AS DECIMAL(38,2)) AS ba
  FROM l FULL JOIN g ON l.d = g.d AND l.ledger_id = g.request_id
  FULL JOIN b ON b.d = g.d AND b.bank_rrn = g.transfer_no
), s AS (
  SELECT *, CASE
    WHEN ledger_id IS NOT NULL AND request_id IS NOT NULL AND bank_rrn IS NOT NULL
         AND la = ga AND ga = ba THEN 'matched'
    WHEN ledger_id IS NOT NULL AND request_id IS NOT NULL AND bank_rrn IS NOT NULL THEN 'amount_mismatch'
    WHEN ledger_id IS NOT NULL AND request_id IS NOT NULL THEN 'no_bank'
    WHEN request_id IS NOT NULL AND bank_rrn IS NOT NULL THEN 'no_ledger'
    WHEN request_id IS NOT NULL THEN 'gateway_only'
    WHEN ledger_id IS NOT NULL THEN 'ledger_only' ELSE 'bank_only' END AS status
  FROM j
)
SELECT business_date, status, count(*) AS key_count, CAST(sum(la) AS DECIMAL(38,2)) AS ledger_amount,
       CAST(sum(ga) AS DECIMAL(38,2)) AS gateway_amount, CAST(sum(ba) AS DECIMAL(38,2)) AS bank_amount
FROM s GROUP BY business_date, status
