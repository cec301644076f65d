-- uses: fact_transaction_load
SELECT n.*,
       CASE WHEN p.transaction_id IS NULL THEN 'inserted'
            WHEN (n.AccountID, n.TransactionDate, n.Amount, n.TransactionType, n.BranchID) IS NOT DISTINCT FROM
                 (p.account_id, p.transaction_date, p.amount, p.transaction_type, p.branch_id) THEN 'unchanged'
            ELSE 'updated' END AS MergeAction
FROM fact_transaction_load n LEFT JOIN posted_transaction p ON p.transaction_id = n.TransactionID
UNION ALL
SELECT transaction_id, account_id, transaction_date, amount, transaction_type, branch_id, 'kept'
FROM posted_transaction
WHERE transaction_id NOT IN (SELECT TransactionID FROM fact_transaction_load)
