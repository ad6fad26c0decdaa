-- Month-to-date RECHARGE total per wallet after each credit.
SELECT ledger_txn_id, retailer_wallet_id, transfer_date, amount_transferred,
       CAST(sum(amount_transferred) OVER w AS DECIMAL(38,2)) AS month_to_date,
       row_number() OVER w AS credit_no
FROM wallet_ledger WHERE comments = 'RECHARGE'
WINDOW w AS (PARTITION BY retailer_wallet_id, date_trunc('month', transfer_date)
             ORDER BY transfer_date, ledger_txn_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
