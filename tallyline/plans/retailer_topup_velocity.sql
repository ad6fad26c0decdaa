-- Busiest one-hour window [t, t + 1h) of credited top-ups per retailer.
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
), c AS (
  SELECT row_number() OVER () AS id, client_id, transfer_timestamp AS t, amount
  FROM credited WHERE client_id IS NOT NULL
), w AS (
  SELECT a.id, a.client_id, a.t, count(*) AS n, sum(b.amount) AS amt
  FROM c a JOIN c b ON a.client_id = b.client_id AND b.t >= a.t AND b.t < a.t + INTERVAL 1 HOUR
  GROUP BY a.id, a.client_id, a.t
), best AS (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY n DESC, coalesce(amt, 0) DESC, t) AS rk
  FROM w
)
SELECT client_id, t AS window_start, n AS transfers_in_hour, CAST(amt AS DECIMAL(38,2)) AS amount_in_hour
FROM best WHERE rk = 1
