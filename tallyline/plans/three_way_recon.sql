-- Three-way reconciliation of business date 2024-01-15: ledger top-ups per
-- (reference, retailer), credited gateway notices per transfer, bank
-- settlements per (RRN, agent), chained by full outer joins.
WITH l AS (
  SELECT w.unique_identification_no AS ledger_id, h.retailer_id AS client_id,
         SUM(w.amount_transferred) AS ledger_amount
  FROM wallet_ledger w JOIN wallet_holders h ON w.retailer_wallet_id = h.ret_wallet_id
  WHERE w.comments IN ('RECHARGE', 'LOAN_REVERSAL')
    AND CAST(w.transfer_date AS DATE) = DATE '2024-01-15'
  GROUP BY w.unique_identification_no, h.retailer_id
), g AS (
  SELECT request_id, transfer_unique_no AS transfer_no, transfer_type AS rail,
         client_id AS g_client, status, COALESCE(SUM(transfer_amt), 0) AS gateway_amount
  FROM collect_notifications
  WHERE CAST(transfer_timestamp AS DATE) = DATE '2024-01-15' AND status = 'CREDITED'
  GROUP BY request_id, transfer_unique_no, transfer_type, client_id, status
), b AS (
  SELECT rrn_num AS bank_rrn, aggent_id, SUM(amount) AS bank_amount
  FROM bank_settlements WHERE value_date = DATE '2024-01-15'
  GROUP BY rrn_num, aggent_id
)
SELECT g.request_id, l.ledger_id, b.bank_rrn, g.transfer_no, g.rail, l.client_id, g.status,
       CAST(COALESCE(g.gateway_amount, 0) AS DECIMAL(38,2)) AS gateway_amount,
       CAST(COALESCE(l.ledger_amount, 0) AS DECIMAL(38,2)) AS ledger_amount,
       CAST(COALESCE(b.bank_amount, 0) AS DECIMAL(38,2)) AS bank_amount,
       CAST(COALESCE(l.ledger_amount, 0) - COALESCE(g.gateway_amount, 0) AS DECIMAL(38,2)) AS ledger_diff,
       CAST(COALESCE(b.bank_amount, 0) - COALESCE(g.gateway_amount, 0) AS DECIMAL(38,2)) AS bank_diff
FROM l FULL JOIN g ON l.ledger_id = g.request_id
FULL JOIN b ON b.bank_rrn = g.transfer_no
