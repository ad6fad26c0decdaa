-- Notices, distinct requests and value per (date, rail, status).
SELECT CAST(transfer_timestamp AS DATE) AS business_date, transfer_type AS rail, status,
       count(*) AS notices, count(DISTINCT request_id) AS requests,
       CAST(sum(transfer_amt) AS DECIMAL(38,2)) AS amount
FROM collect_notifications GROUP BY 1, 2, 3
