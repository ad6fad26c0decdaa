-- Statement files of business date 2024-01-15 (run date 2024-01-16).
SELECT source_path,
       regexp_extract(source_path, '^2024/01/15/(.*/)?BS_20240115_([^/]+)\.(?i:csv)$', 2) AS account,
       DATE '2024-01-15' AS business_date, count(*) AS line_count
FROM statement_lines
WHERE regexp_matches(source_path, '^2024/01/15/(.*/)?BS_20240115_[^/]+\.(?i:csv)$')
GROUP BY source_path
