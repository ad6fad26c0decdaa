-- References with two or more RECHARGE rows, with their reversals.
SELECT unique_identification_no AS reference,
       count(*) FILTER (WHERE comments = 'RECHARGE') AS credits,
       count(*) FILTER (WHERE comments = 'RECHARGE_REVERSAL') AS reversals,
       CAST(coalesce(sum(amount_transferred) FILTER (WHERE comments = 'RECHARGE'), 0) AS DECIMAL(38,2)) AS credited_amount,
       CAST(coalesce(sum(amount_transferred) FILTER (WHERE comments = 'RECHARGE_REVERSAL'), 0) AS DECIMAL(38,2)) AS reversed_amount,
       CAST(coalesce(sum(amount_transferred) FILTER (WHERE comments = 'RECHARGE'), 0)
            - coalesce(sum(amount_transferred) FILTER (WHERE comments = 'RECHARGE_REVERSAL'), 0)
            - max(amount_transferred) FILTER (WHERE comments = 'RECHARGE') AS DECIMAL(38,2)) AS excess_amount,
       count(DISTINCT retailer_wallet_id) FILTER (WHERE comments = 'RECHARGE') AS wallets,
       min(transfer_date) FILTER (WHERE comments = 'RECHARGE') AS first_credit_at,
       max(transfer_date) FILTER (WHERE comments = 'RECHARGE') AS last_credit_at
FROM wallet_ledger WHERE unique_identification_no IS NOT NULL
GROUP BY unique_identification_no
HAVING count(*) FILTER (WHERE comments = 'RECHARGE') >= 2
