-- RRNs settled to two or more agents, reloaded rows counted once.
WITH d AS (SELECT DISTINCT rrn_num, aggent_id, amount, value_date FROM bank_settlements
           WHERE rrn_num IS NOT NULL)
SELECT rrn_num, count(DISTINCT aggent_id) AS agents, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,
       min(value_date) AS first_value_date, max(value_date) AS last_value_date,
       list_sort(list(DISTINCT aggent_id)) AS agent_list
FROM d GROUP BY rrn_num HAVING count(DISTINCT aggent_id) >= 2
