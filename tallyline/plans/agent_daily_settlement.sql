-- Settled value per (value date, agent), reloaded rows counted once.
WITH d AS (
  SELECT rrn_num, aggent_id, amount, value_date, count(*) AS loads
  FROM bank_settlements GROUP BY rrn_num, aggent_id, amount, value_date
)
SELECT value_date, aggent_id, count(*) AS settlements, CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       count(DISTINCT rrn_num) AS rrn_count, count(*) FILTER (WHERE loads > 1) AS reloaded
FROM d GROUP BY value_date, aggent_id
