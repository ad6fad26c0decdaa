-- Credited transfers up to 2024-03-31 without a RECHARGE row by the end of that day.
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
)
SELECT request_id, client_id, amount, business_date,
       CAST(DATE '2024-03-31' - business_date AS INTEGER) AS age_days,
       CASE WHEN DATE '2024-03-31' - business_date <= 1 THEN '0-1'
            WHEN DATE '2024-03-31' - business_date <= 7 THEN '2-7'
            WHEN DATE '2024-03-31' - business_date <= 30 THEN '8-30' ELSE '31+' END AS bucket
FROM credited c
WHERE business_date <= DATE '2024-03-31'
  AND NOT EXISTS (SELECT 1 FROM wallet_ledger w
                  WHERE w.unique_identification_no = c.request_id AND w.comments = 'RECHARGE'
                    AND w.transfer_date < TIMESTAMP '2024-04-01 00:00:00')
