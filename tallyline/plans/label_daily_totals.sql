-- Ledger totals per date, exact label and direction.
SELECT CAST(transfer_date AS DATE) AS business_date, comments, dr_cr, count(*) AS movements,
       CAST(sum(amount_transferred) AS DECIMAL(38,2)) AS amount,
       count(DISTINCT retailer_wallet_id) AS wallets,
       comments IN ('RECHARGE', 'RECHARGE_REVERSAL', 'LOAN', 'LOAN_REVERSAL') AS configured,
       CASE WHEN upper(trim(comments)) IN ('RECHARGE', 'RECHARGE_REVERSAL', 'LOAN', 'LOAN_REVERSAL')
            THEN upper(trim(comments)) END AS near_label
FROM wallet_ledger GROUP BY 1, 2, 3
