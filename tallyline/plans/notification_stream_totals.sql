-- Per (day, rail): requests counted at their first on-time CREDITED notice
-- (earliest received_at, ties to the larger amount, then rail, NULL last, then
-- the earlier day), and late notices dropped.
WITH c AS (
  SELECT request_id, CAST(transfer_timestamp AS DATE) AS business_date, transfer_type AS rail,
         transfer_amt, received_at,
         received_at <= CAST(CAST(transfer_timestamp AS DATE) + 2 AS TIMESTAMP) AS on_time
  FROM collect_notifications WHERE status = 'CREDITED'
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at,
                               transfer_amt DESC NULLS LAST, rail NULLS LAST,
                               business_date) AS rn
  FROM c WHERE on_time
), counted AS (
  SELECT business_date, rail, count(*) AS transfers, sum(transfer_amt) AS amount
  FROM firsts WHERE rn = 1 GROUP BY business_date, rail
), late AS (
  SELECT business_date, rail, count(*) AS late_dropped FROM c WHERE NOT on_time
  GROUP BY business_date, rail
)
SELECT coalesce(counted.business_date, late.business_date) AS business_date,
       coalesce(counted.rail, late.rail) AS rail,
       coalesce(transfers, 0) AS transfers, CAST(amount AS DECIMAL(38,2)) AS amount,
       coalesce(late_dropped, 0) AS late_dropped
FROM counted FULL JOIN late
  ON counted.business_date = late.business_date AND counted.rail IS NOT DISTINCT FROM late.rail
