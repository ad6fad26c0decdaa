-- Notice arrival delays per (date, rail) with nearest-rank p50 / p95.
WITH d AS (
  SELECT CAST(transfer_timestamp AS DATE) AS business_date, transfer_type AS rail,
         CAST(sign((epoch_us(received_at) - epoch_us(transfer_timestamp))) * (abs((epoch_us(received_at) - epoch_us(transfer_timestamp))) // 1000000) AS BIGINT) AS delay
  FROM collect_notifications WHERE transfer_type IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY business_date, rail ORDER BY delay) AS pos,
         count(*) OVER (PARTITION BY business_date, rail) AS n
  FROM d
)
SELECT business_date, rail, n AS notices,
       max(delay) FILTER (WHERE pos = (n * 50 + 99) // 100) AS p50,
       max(delay) FILTER (WHERE pos = (n * 95 + 99) // 100) AS p95,
       max(delay) AS max_delay, count(*) FILTER (WHERE delay > 3600) AS late_notices
FROM r GROUP BY business_date, rail, n
