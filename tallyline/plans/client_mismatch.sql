-- (transfer, RECHARGE row) pairs whose wallet's current retailer differs from the client.
-- credited: one row per request with a CREDITED notice (largest amount, earliest
-- notice's time, client and rail, smallest transfer number, latest status).
WITH credited_notices AS (
  SELECT * FROM collect_notifications WHERE status = 'CREDITED'
), first_notice AS (
  SELECT request_id, client_id, transfer_type, transfer_timestamp,
         row_number() OVER (PARTITION BY request_id ORDER BY transfer_timestamp,
                            client_id NULLS LAST, transfer_type NULLS LAST) AS rn
  FROM credited_notices
), credited_agg AS (
  SELECT request_id, max(transfer_amt) AS amount, min(transfer_unique_no) AS transfer_no,
         count(*) AS notices
  FROM credited_notices GROUP BY request_id
), latest_notice AS (
  SELECT request_id, status,
         row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC,
           CASE status WHEN 'RETURNED' THEN 0 WHEN 'REJECTED' THEN 1 WHEN 'CREDITED' THEN 2
                       WHEN 'PENDING' THEN 3 ELSE 4 END, status DESC) AS rn
  FROM collect_notifications
), credited AS (
  SELECT a.request_id, a.transfer_no, f.client_id, f.transfer_type AS rail, a.amount,
         f.transfer_timestamp, CAST(f.transfer_timestamp AS DATE) AS business_date,
         a.notices, l.status AS final_status
  FROM credited_agg a
  JOIN first_notice f ON f.request_id = a.request_id AND f.rn = 1
  JOIN latest_notice l ON l.request_id = a.request_id AND l.rn = 1
), current_holder AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ret_wallet_id ORDER BY updated_at DESC,
                                 retailer_id NULLS LAST, retailer_name NULLS LAST) AS rn
    FROM wallet_holders) WHERE rn = 1
)
SELECT c.request_id, w.ledger_txn_id, c.client_id AS gateway_client_id, w.retailer_wallet_id,
       h.retailer_id AS holder_retailer_id
FROM credited c
JOIN wallet_ledger w ON w.unique_identification_no = c.request_id AND w.comments = 'RECHARGE'
LEFT JOIN current_holder h ON h.ret_wallet_id = w.retailer_wallet_id
WHERE h.retailer_id IS NULL OR c.client_id IS NULL OR h.retailer_id <> c.client_id
