-- Files delivered under names differing only in case, and whether they agree.
WITH paths AS (SELECT DISTINCT source_path, lower(source_path) AS file_key FROM statement_lines
), groups AS (
  SELECT file_key, count(*) AS copies, list_sort(list(source_path)) AS paths
  FROM paths GROUP BY file_key HAVING count(*) >= 2
), per_path AS (
  SELECT source_path, count(*) AS n FROM statement_lines GROUP BY source_path
), holders AS (
  SELECT lower(source_path) AS file_key, count(DISTINCT source_path) AS h
  FROM statement_lines
  GROUP BY lower(source_path), line_no, row_number, transaction_date, cod_account_number, narration,
           value_date, cheque_number, drcr_flag, amount, date_post, running_balance, urn,
           bank_reference_number
)
SELECT g.file_key, g.copies, g.paths, p.n AS lines,
       NOT EXISTS (SELECT 1 FROM holders x WHERE x.file_key = g.file_key AND x.h < g.copies) AS identical
FROM groups g JOIN per_path p ON p.source_path = g.paths[1]
