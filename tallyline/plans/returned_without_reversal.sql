-- Requests with a RETURNED notice and a RECHARGE row but no RECHARGE_REVERSAL row.
WITH returned AS (
  SELECT request_id, min(received_at) AS returned_at FROM collect_notifications
  WHERE status = 'RETURNED' GROUP BY request_id
), recharges AS (
  SELECT unique_identification_no AS request_id, retailer_wallet_id,
         sum(amount_transferred) OVER (PARTITION BY unique_identification_no) AS amt,
         row_number() OVER (PARTITION BY unique_identification_no
                            ORDER BY transfer_date, ledger_txn_id) AS rn
  FROM wallet_ledger WHERE comments = 'RECHARGE' AND unique_identification_no IS NOT NULL
)
SELECT r.request_id, r.returned_at, CAST(x.amt AS DECIMAL(38,2)) AS recharge_amount,
       x.retailer_wallet_id
FROM returned r JOIN recharges x ON x.request_id = r.request_id AND x.rn = 1
WHERE NOT EXISTS (SELECT 1 FROM wallet_ledger w WHERE w.unique_identification_no = r.request_id
                  AND w.comments = 'RECHARGE_REVERSAL')
