-- Each request's latest notice: latest received_at, then status precedence,
-- latest transfer time, smallest transfer number (NULL last); notices still tied
-- prefer non-NULL client, rail and amount.
WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY request_id) AS notices,
         row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC,
           CASE status WHEN 'RETURNED' THEN 0 WHEN 'REJECTED' THEN 1 WHEN 'CREDITED' THEN 2
                       WHEN 'PENDING' THEN 3 ELSE 4 END,
           transfer_timestamp DESC, transfer_unique_no NULLS LAST, client_id NULLS LAST,
           transfer_type NULLS LAST, transfer_amt NULLS LAST) AS rn
  FROM collect_notifications WHERE request_id IS NOT NULL
)
SELECT request_id, client_id, transfer_unique_no, transfer_type, status, transfer_amt,
       transfer_timestamp, received_at, notices
FROM ranked WHERE rn = 1
