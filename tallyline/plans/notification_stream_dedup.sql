-- The notice stream with exact repeats removed: each distinct notice once.
SELECT DISTINCT request_id, client_id, transfer_unique_no, transfer_type, status, transfer_amt,
       transfer_timestamp, remitter_ifsc, remitter_account, remarks, received_at
FROM collect_notifications
