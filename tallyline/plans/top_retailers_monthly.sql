-- Top ten retailers by credited value per month.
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
), m AS (
  SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, client_id, amount FROM credited
), totals AS (SELECT month, sum(amount) AS month_total FROM m GROUP BY month
), per_client AS (
  SELECT month, client_id, sum(amount) AS amount, count(*) AS transfers
  FROM m WHERE client_id IS NOT NULL GROUP BY month, client_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY amount DESC NULLS LAST, client_id) AS rk
  FROM per_client
)
SELECT r.month, CAST(rk AS INTEGER) AS rank, client_id, CAST(amount AS DECIMAL(38,2)) AS amount,
       transfers, CAST(amount AS DOUBLE) / CAST(month_total AS DOUBLE) AS share
FROM ranked r JOIN totals t USING (month) WHERE rk <= 10
