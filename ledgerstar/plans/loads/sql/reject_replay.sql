-- uses: _judged, _latest_changes
SELECT transaction_id AS TransactionID, account_id AS AccountID, transaction_date AS TransactionDate, amount AS Amount,
       transaction_type AS TransactionType, branch_id AS BranchID,
       CASE WHEN account_id NOT IN (SELECT account_id FROM _latest_changes WHERE op <> 'D') THEN 'ACCOUNT_FK'
            WHEN branch_id NOT IN (SELECT branch_id FROM src_branch) THEN 'BRANCH_FK'
            ELSE 'LOADED' END AS Outcome
FROM _judged
WHERE is_first AND reason = 'ACCOUNT_FK'
