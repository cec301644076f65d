SELECT 'DimBranch' AS TableName, count(*) AS RecordCount, count(*) FILTER (branch_name IS NULL) AS NullNames
FROM src_branch
UNION ALL SELECT 'DimAccount', count(*), count(*) FILTER (account_type IS NULL OR status IS NULL) FROM src_account
UNION ALL SELECT 'DimCustomer', count(*), count(*) FILTER (customer_name IS NULL OR email IS NULL) FROM src_customer
UNION ALL SELECT 'FactTransaction', count(*), count(*) FILTER (amount IS NULL OR transaction_type IS NULL)
FROM posted_transaction
