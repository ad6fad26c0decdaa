-- Every wallet's balances and movements per month, from its first month to the ledger's last.
WITH moves AS (
    SELECT retailer_wallet_id, transfer_date, ledger_txn_id,
           date_trunc('month', transfer_date)::DATE AS month,
           CASE WHEN dr_cr = 'CR' THEN amount_transferred ELSE 0 END AS credit,
           CASE WHEN dr_cr = 'DR' THEN amount_transferred ELSE 0 END AS debit
    FROM wallet_ledger
),
balances AS (
    SELECT *, sum(credit - debit) OVER (
        PARTITION BY retailer_wallet_id ORDER BY transfer_date, ledger_txn_id
        ROWS UNBOUNDED PRECEDING) AS balance
    FROM moves
),
wallet_months AS (
    SELECT retailer_wallet_id,
           unnest(generate_series(min(month), (SELECT max(month) FROM moves), INTERVAL 1 MONTH))::DATE AS month
    FROM moves
    GROUP BY retailer_wallet_id
),
monthly AS (
    SELECT w.retailer_wallet_id, w.month,
           coalesce(sum(b.credit), 0) AS credits, coalesce(sum(b.debit), 0) AS debits,
           count(b.ledger_txn_id) AS movements, min(b.balance) AS lowest
    FROM wallet_months w
    LEFT JOIN balances b ON b.retailer_wallet_id = w.retailer_wallet_id AND b.month = w.month
    GROUP BY ALL
),
closed AS (
    SELECT *, sum(credits - debits) OVER (
        PARTITION BY retailer_wallet_id ORDER BY month ROWS UNBOUNDED PRECEDING) AS closing
    FROM monthly
)
SELECT retailer_wallet_id, month,
       (closing - credits + debits)::DECIMAL(38, 2) AS opening_balance,
       credits::DECIMAL(38, 2) AS credits, debits::DECIMAL(38, 2) AS debits, movements,
       least(closing - credits + debits, lowest)::DECIMAL(38, 2) AS lowest_balance,
       closing::DECIMAL(38, 2) AS closing_balance
FROM closed
