-- Control totals for every date of 2024-01-01 .. 2024-03-31, zeros for quiet sources.
-- Statement typing: header line skipped, text trimmed with '', 'NA', 'NaN' as NULL,
-- times and dates in the accepted layouts, money with up to two decimals; a line
-- whose non-NULL field does not type is quarantined (failed_field).
WITH one_copy AS (
  SELECT l.* FROM statement_lines l
  JOIN (SELECT min(source_path) AS source_path FROM statement_lines GROUP BY lower(source_path)) k
    USING (source_path)
), cleaned AS (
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
  FROM one_copy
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
), backfill AS (
  SELECT file_date, line_no, ts_t AS transaction_date, acct_t AS cod_account_number, narration,
         vd_t AS value_date, cheque_number, drcr_flag, amt_t AS amount, dp_t AS date_post,
         bal_t AS running_balance, urn, bank_reference_number,
         parts[1] AS txns_id, parts[2] AS rrn_num, parts[3] AS mobile_num, parts[4] AS aggent_id
  FROM checked WHERE failed_field IS NULL
), days AS (
  SELECT CAST(d AS DATE) AS business_date
  FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) t(d)
), led AS (
  SELECT CAST(transfer_date AS DATE) AS business_date,
         count(*) FILTER (WHERE comments IN ('RECHARGE', 'LOAN')) AS txn_count,
         count(*) FILTER (WHERE comments = 'RECHARGE') AS recharge_count,
         count(*) FILTER (WHERE comments = 'LOAN') AS loan_count,
         sum(amount_transferred) FILTER (WHERE comments = 'RECHARGE_REVERSAL') AS rr,
         sum(amount_transferred) FILTER (WHERE comments = 'LOAN_REVERSAL') AS lr,
         sum(amount_transferred) FILTER (WHERE comments IN ('RECHARGE', 'LOAN_REVERSAL')) AS net
  FROM wallet_ledger GROUP BY 1
), bank AS (
  SELECT file_date AS business_date, sum(amount) AS bank FROM backfill
  WHERE txns_id = '900001' AND drcr_flag = 'C' AND CAST(transaction_date AS DATE) = file_date
  GROUP BY 1
), gw AS (
  SELECT CAST(transfer_timestamp AS DATE) AS business_date,
         sum(transfer_amt) FILTER (WHERE transfer_type = 'IMPS') AS imps,
         sum(transfer_amt) FILTER (WHERE transfer_type = 'NEFT') AS neft,
         sum(transfer_amt) FILTER (WHERE transfer_type = 'RTGS') AS rtgs,
         sum(transfer_amt) FILTER (WHERE transfer_type = 'UPI') AS upi,
         sum(transfer_amt) AS net
  FROM collect_notifications WHERE status = 'CREDITED' GROUP BY 1
), z AS (
  SELECT d.business_date,
         coalesce(led.txn_count, 0) AS txn_count,
         CAST(coalesce(bank.bank, 0) AS DECIMAL(38,2)) AS bank_credit_amount,
         coalesce(led.recharge_count, 0) AS recharge_count, coalesce(led.loan_count, 0) AS loan_count,
         CAST(coalesce(led.rr, 0) AS DECIMAL(38,2)) AS recharge_reversal_amount,
         CAST(coalesce(led.lr, 0) AS DECIMAL(38,2)) AS loan_reversal_amount,
         CAST(coalesce(led.net, 0) AS DECIMAL(38,2)) AS ledger_net_amount,
         CAST(coalesce(gw.imps, 0) AS DECIMAL(38,2)) AS imps_amount,
         CAST(coalesce(gw.neft, 0) AS DECIMAL(38,2)) AS neft_amount,
         CAST(coalesce(gw.rtgs, 0) AS DECIMAL(38,2)) AS rtgs_amount,
         CAST(coalesce(gw.upi, 0) AS DECIMAL(38,2)) AS upi_amount,
         CAST(coalesce(gw.net, 0) AS DECIMAL(38,2)) AS gateway_net_amount
  FROM days d LEFT JOIN led USING (business_date) LEFT JOIN bank USING (business_date)
  LEFT JOIN gw USING (business_date)
)
SELECT *, CAST(bank_credit_amount - ledger_net_amount AS DECIMAL(38,2)) AS bank_vs_ledger_diff,
       CAST(bank_credit_amount - gateway_net_amount AS DECIMAL(38,2)) AS bank_vs_gateway_diff
FROM z
