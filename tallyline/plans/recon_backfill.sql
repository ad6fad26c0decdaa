-- Three-way reconciliation of every date of 2024-01-01 .. 2024-03-31, sources
-- meeting only on the same business date.
WITH l AS (
  SELECT CAST(w.transfer_date AS DATE) AS d, w.unique_identification_no AS ledger_id,
         h.retailer_id AS client_id, SUM(w.amount_transferred) AS ledger_amount
  FROM wallet_ledger w JOIN wallet_holders h ON w.retailer_wallet_id = h.ret_wallet_id
  WHERE w.comments IN ('RECHARGE', 'LOAN_REVERSAL') AND CAST(w.transfer_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  GROUP BY 1, 2, 3
), g AS (
  SELECT CAST(transfer_timestamp AS DATE) AS d, request_id, transfer_unique_no AS transfer_no,
         transfer_type AS rail, client_id AS g_client, status,
         COALESCE(SUM(transfer_amt), 0) AS gateway_amount
  FROM collect_notifications
  WHERE status = 'CREDITED'
    AND CAST(transfer_timestamp AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  GROUP BY 1, 2, 3, 4, 5, 6
), b AS (
  SELECT value_date AS d, rrn_num AS bank_rrn, aggent_id, SUM(amount) AS bank_amount
  FROM bank_settlements WHERE value_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  GROUP BY 1, 2, 3
)
SELECT coalesce(g.d, l.d, b.d) AS business_date, g.request_id, l.ledger_id, b.bank_rrn,
       g.transfer_no, g.rail, l.client_id, g.status,
       CAST(COALESCE(g.gateway_amount, 0) AS DECIMAL(38,2)) AS gateway_amount,
       CAST(COALESCE(l.ledger_amount, 0) AS DECIMAL(38,2)) AS ledger_amount,
       CAST(COALESCE(b.bank_amount, 0) AS DECIMAL(38,2)) AS bank_amount,
       CAST(COALESCE(l.ledger_amount, 0) - COALESCE(g.gateway_amount, 0) AS DECIMAL(38,2)) AS ledger_diff,
       CAST(COALESCE(b.bank_amount, 0) - COALESCE(g.gateway_amount, 0) AS DECIMAL(38,2)) AS bank_diff
FROM l FULL JOIN g ON l.d = g.d AND l.ledger_id = g.request_id
FULL JOIN b ON b.d = g.d AND b.bank_rrn = g.transfer_no
