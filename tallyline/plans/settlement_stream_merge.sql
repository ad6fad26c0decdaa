-- Per RRN (NULL its own row): distinct settlements summed, agents, value dates, last load.
WITH d AS (
  SELECT rrn_num, aggent_id, amount, value_date, max(loaded_at) AS last_loaded_at
  FROM bank_settlements GROUP BY rrn_num, aggent_id, amount, value_date
)
SELECT rrn_num, CAST(sum(amount) AS DECIMAL(38,2)) AS settled_amount,
       count(DISTINCT aggent_id) AS agents, min(value_date) AS first_value_date,
       max(value_date) AS last_value_date, max(last_loaded_at) AS last_loaded_at
FROM d GROUP BY rrn_num
