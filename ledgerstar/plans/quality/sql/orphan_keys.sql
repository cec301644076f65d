SELECT 'Missing AccountID' AS Issue, transaction_id AS RowID, account_id AS MissingID
FROM posted_transaction ANTI JOIN src_account USING (account_id)
UNION ALL SELECT 'Missing BranchID', transaction_id, branch_id
FROM posted_transaction ANTI JOIN src_branch USING (branch_id)
UNION ALL SELECT 'Missing CustomerID', account_id, customer_id
FROM src_account ANTI JOIN src_customer USING (customer_id)
