-- Monthly top-up totals per source with source and grand subtotals.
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
), src AS (
  SELECT CAST(date_trunc('month', transfer_date) AS DATE) AS month, 'ledger' AS source,
         amount_transferred AS amount
  FROM wallet_ledger WHERE comments = 'RECHARGE'
  UNION ALL
  SELECT CAST(date_trunc('month', business_date) AS DATE), 'gateway', amount FROM credited
  UNION ALL
  SELECT CAST(date_trunc('month', value_date) AS DATE), 'bank', amount
  FROM (SELECT DISTINCT rrn_num, aggent_id, amount, value_date FROM bank_settlements)
)
SELECT month, source, count(*) AS records, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM src GROUP BY GROUPING SETS ((month, source), (source), ())
