-- Loan references with their manual reversals, and reversals without a loan.
WITH p AS (
  SELECT unique_identification_no AS reference,
         count(*) FILTER (WHERE comments = 'LOAN') AS loans,
         count(*) FILTER (WHERE comments = 'LOAN_REVERSAL') AS reversals,
         CAST(coalesce(sum(amount_transferred) FILTER (WHERE comments = 'LOAN'), 0) AS DECIMAL(38,2)) AS loan_amount,
         CAST(coalesce(sum(amount_transferred) FILTER (WHERE comments = 'LOAN_REVERSAL'), 0) AS DECIMAL(38,2)) AS reversal_amount,
         min(transfer_date) FILTER (WHERE comments = 'LOAN') AS first_loan_at
  FROM wallet_ledger
  WHERE unique_identification_no IS NOT NULL AND comments IN ('LOAN', 'LOAN_REVERSAL')
  GROUP BY unique_identification_no
)
SELECT reference, loans, reversals, loan_amount, reversal_amount,
       CAST(loan_amount - reversal_amount AS DECIMAL(38,2)) AS outstanding, first_loan_at,
       CASE WHEN loans = 0 THEN 'orphan_reversal'
            WHEN loan_amount - reversal_amount = 0 THEN 'reversed'
            WHEN loan_amount - reversal_amount < 0 THEN 'over_reversed' ELSE 'open' END AS status
FROM p
