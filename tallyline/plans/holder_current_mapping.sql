-- One current holder row per wallet, with the wallet's number of distinct rows.
WITH versions AS (
  SELECT ret_wallet_id, count(*) AS versions FROM (SELECT DISTINCT * FROM wallet_holders)
  GROUP BY ret_wallet_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ret_wallet_id ORDER BY updated_at DESC,
                               retailer_id NULLS LAST, retailer_name NULLS LAST) AS rn
  FROM wallet_holders
)
SELECT r.ret_wallet_id, retailer_id, retailer_name, agent_code, mobile_no, state_code, kyc_status,
       onboarded_on, updated_at, v.versions
FROM ranked r JOIN versions v USING (ret_wallet_id) WHERE rn = 1
