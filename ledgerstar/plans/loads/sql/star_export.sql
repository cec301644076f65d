-- uses: dim_customer_load
SELECT transaction_id AS TransactionID, account_id AS AccountID, transaction_date AS TransactionDate, amount AS Amount,
       transaction_type AS TransactionType, branch_id AS BranchID,
       CAST(date_trunc('month', transaction_date) AS DATE) AS TransactionMonth,
       account_type AS AccountType, status AS Status, customer_id AS CustomerID, CustomerName, CityName, StateName,
       branch_name AS BranchName
FROM posted_transaction
LEFT JOIN src_account USING (account_id)
LEFT JOIN src_branch USING (branch_id)
LEFT JOIN dim_customer_load c ON c.CustomerID = customer_id
