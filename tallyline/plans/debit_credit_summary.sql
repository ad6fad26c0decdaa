-- Bank summary of 2024-01-15 over that day's statement log (product lines of
-- the day's files, as in statement_ingest.sql), restricted to lines dated that
-- day: debits per exact timestamp and code beside credits per date and code,
-- paired on the date alone.
WITH day_lines AS (
  SELECT * FROM statement_lines
  WHERE starts_with(source_path, '2024/01/15/')
    AND regexp_matches(source_path, '^2024/01/15/(.*/)?BS_20240115_[^/]+\.(?i:csv)$')
), chosen AS (
  SELECT min(source_path) AS source_path FROM day_lines GROUP BY lower(source_path)
), c AS (
  SELECT
    CASE WHEN trim(transaction_date) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(transaction_date) END AS ts,
    CASE WHEN trim(cod_account_number) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(cod_account_number) END AS acct,
    CASE WHEN trim(narration) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(narration) END AS narration,
    CASE WHEN trim(value_date) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(value_date) END AS vd,
    CASE WHEN trim(drcr_flag) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(drcr_flag) END AS drcr_flag,
    CASE WHEN trim(amount) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(amount) END AS amt,
    CASE WHEN trim(date_post) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(date_post) END AS dp,
    CASE WHEN trim(running_balance) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(running_balance) END AS bal
  FROM day_lines d JOIN chosen USING (source_path)
  WHERE d.line_no <> 1
), t AS (
  SELECT *,
    CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_matches(ts, '^\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}$') THEN try_strptime(ts, '%d-%m-%Y %H:%M:%S')
         WHEN regexp_matches(ts, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$') THEN try_strptime(ts, '%d/%m/%Y %H:%M') END AS ts_t,
    CASE WHEN regexp_matches(acct, '^[0-9]+$') THEN TRY_CAST(acct AS BIGINT) END AS acct_t,
    CASE WHEN regexp_matches(vd, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(vd, '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(vd, '^\d{2}-\d{2}-\d{4}$') THEN CAST(try_strptime(vd, '%d-%m-%Y') AS DATE) END AS vd_t,
    CASE WHEN regexp_matches(amt, '^[+-]?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(amt AS DECIMAL(18,2)) END AS amt_t,
    CASE WHEN regexp_matches(dp, '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(dp, '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(dp, '^\d{2}-\d{2}-\d{4}$') THEN CAST(try_strptime(dp, '%d-%m-%Y') AS DATE) END AS dp_t,
    CASE WHEN regexp_matches(bal, '^[+-]?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(bal AS DECIMAL(18,2)) END AS bal_t,
    string_split(narration, '/')[1] AS txns_id
  FROM c
), log AS (
  SELECT ts_t AS transaction_date, drcr_flag, amt_t AS amount, txns_id FROM t
  WHERE (ts IS NULL OR ts_t IS NOT NULL) AND (acct IS NULL OR acct_t IS NOT NULL)
    AND (vd IS NULL OR vd_t IS NOT NULL) AND (amt IS NULL OR amt_t IS NOT NULL)
    AND (dp IS NULL OR dp_t IS NOT NULL) AND (bal IS NULL OR bal_t IS NOT NULL)
    AND txns_id = '900001'
), debit AS (
  SELECT CAST(transaction_date AS DATE) AS debit_date, sum(amount) AS debit_amount
  FROM log WHERE CAST(transaction_date AS DATE) = DATE '2024-01-15' AND drcr_flag = 'D'
  GROUP BY transaction_date, txns_id
), credit AS (
  SELECT CAST(transaction_date AS DATE) AS business_date, txns_id AS narrative, sum(amount) AS credit_amount
  FROM log WHERE CAST(transaction_date AS DATE) = DATE '2024-01-15' AND drcr_flag = 'C'
  GROUP BY CAST(transaction_date AS DATE), txns_id
)
SELECT credit.business_date, credit.narrative,
       CAST(debit.debit_amount AS DECIMAL(38,2)) AS debit_amount,
       CAST(credit.credit_amount AS DECIMAL(38,2)) AS credit_amount
FROM debit FULL JOIN credit ON credit.business_date = debit.debit_date
