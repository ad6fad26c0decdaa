-- FIFO allocation of each agent's distinct settlements to its credited transfers.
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
), agents AS (
  SELECT retailer_id, min(agent_code) AS aggent_id FROM current_holder
  WHERE retailer_id IS NOT NULL AND agent_code IS NOT NULL GROUP BY retailer_id
), t AS (
  SELECT a.aggent_id, c.request_id,
         sum(coalesce(c.amount, 0)) OVER (PARTITION BY a.aggent_id ORDER BY c.transfer_timestamp, c.request_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t_end,
         coalesce(c.amount, 0) AS a
  FROM credited c JOIN agents a ON a.retailer_id = c.client_id
), s AS (
  SELECT aggent_id, rrn_num, value_date, amount,
         sum(amount) OVER (PARTITION BY aggent_id ORDER BY value_date, rrn_num NULLS LAST, amount
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s_end
  FROM (SELECT DISTINCT rrn_num, aggent_id, amount, value_date FROM bank_settlements)
)
SELECT t.aggent_id, t.request_id, s.rrn_num, s.value_date,
       CAST(least(t.t_end, s.s_end) - greatest(t.t_end - t.a, s.s_end - s.amount) AS DECIMAL(38,2)) AS allocated
FROM t JOIN s ON t.aggent_id = s.aggent_id
 AND greatest(t.t_end - t.a, s.s_end - s.amount) < least(t.t_end, s.s_end)
