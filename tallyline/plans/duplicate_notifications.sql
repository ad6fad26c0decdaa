-- Groups of notices equal in every column but received_at.
SELECT request_id, status, transfer_amt, transfer_timestamp, count(*) AS copies,
       count(*) - count(DISTINCT received_at) AS exact_copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM collect_notifications
GROUP BY request_id, client_id, transfer_unique_no, transfer_type, status, transfer_amt,
         transfer_timestamp, remitter_ifsc, remitter_account, remarks
HAVING count(*) >= 2
