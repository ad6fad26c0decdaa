-- Distinct settlements whose RRN is NULL or on no notice of any status.
SELECT rrn_num, aggent_id, amount, value_date, count(*) AS loads
FROM bank_settlements b
WHERE rrn_num IS NULL
   OR NOT EXISTS (SELECT 1 FROM collect_notifications n WHERE n.transfer_unique_no = b.rrn_num)
GROUP BY rrn_num, aggent_id, amount, value_date
