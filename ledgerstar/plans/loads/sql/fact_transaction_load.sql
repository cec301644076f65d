-- uses: _judged
SELECT transaction_id AS TransactionID, account_id AS AccountID, transaction_date AS TransactionDate, amount AS Amount,
       transaction_type AS TransactionType, branch_id AS BranchID
FROM _judged
WHERE is_first AND reason IS NULL
