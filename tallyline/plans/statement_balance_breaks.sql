-- Lines whose running balance does not follow from the previous typed line.
-- Statement typing: header line skipped, text trimmed with '', 'NA', 'NaN' as NULL,
-- times and dates in the accepted layouts, money with up to two decimals; a line
-- whose non-NULL field does not type is quarantined (failed_field).
WITH cleaned AS (
  SELECT source_path, line_no,
    CASE WHEN trim(transaction_date) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(transaction_date) END AS ts,
    CASE WHEN trim(cod_account_number) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(cod_account_number) END AS acct,
    CASE WHEN trim(narration) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(narration) END AS narration,
    CASE WHEN trim(value_date) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(value_date) END AS vd,
    CASE WHEN trim(cheque_number) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(cheque_number) END AS cheque_number,
    CASE WHEN trim(drcr_flag) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(drcr_flag) END AS drcr_flag,
    CASE WHEN trim(amount) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(amount) END AS amt,
    CASE WHEN trim(date_post) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(date_post) END AS dp,
    CASE WHEN trim(running_balance) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(running_balance) END AS bal,
    CASE WHEN trim(urn) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(urn) END AS urn,
    CASE WHEN trim(bank_reference_number) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(bank_reference_number) END AS bank_reference_number,
    transaction_date AS raw_ts, cod_account_number AS raw_acct, value_date AS raw_vd,
    amount AS raw_amt, date_post AS raw_dp, running_balance AS raw_bal
  FROM statement_lines
  WHERE line_no <> 1
), typed AS (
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
    string_split(narration, '/') AS parts,
    CASE WHEN regexp_matches(source_path, '^\d{4}/\d{2}/\d{2}/')
         THEN TRY_CAST(replace(substr(source_path, 1, 10), '/', '-') AS DATE) END AS file_date
  FROM cleaned
), checked AS (
  SELECT *,
    CASE WHEN ts IS NOT NULL AND ts_t IS NULL THEN 'transaction_date'
         WHEN acct IS NOT NULL AND acct_t IS NULL THEN 'cod_account_number'
         WHEN vd IS NOT NULL AND vd_t IS NULL THEN 'value_date'
         WHEN amt IS NOT NULL AND amt_t IS NULL THEN 'amount'
         WHEN dp IS NOT NULL AND dp_t IS NULL THEN 'date_post'
         WHEN bal IS NOT NULL AND bal_t IS NULL THEN 'running_balance' END AS failed_field
  FROM typed
), good AS (
  SELECT source_path, line_no, bal_t AS bal, amt_t AS amt, upper(drcr_flag) AS flag,
         lag(line_no) OVER (PARTITION BY source_path ORDER BY line_no) AS prev_line,
         lag(bal_t) OVER (PARTITION BY source_path ORDER BY line_no) AS prev_bal
  FROM checked WHERE failed_field IS NULL
), e AS (
  SELECT *, CAST(prev_bal + CASE flag WHEN 'C' THEN amt ELSE -amt END AS DECIMAL(38,2)) AS expected
  FROM good
  WHERE prev_line IS NOT NULL AND prev_bal IS NOT NULL AND bal IS NOT NULL AND amt IS NOT NULL
    AND flag IN ('C', 'D')
)
SELECT source_path, line_no, CAST(prev_line AS INTEGER) AS previous_line_no,
       expected AS expected_balance, bal AS running_balance,
       CAST(bal - expected AS DECIMAL(38,2)) AS gap
FROM e WHERE bal <> expected
