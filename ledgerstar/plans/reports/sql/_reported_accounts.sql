-- uses: dim_customer_load
SELECT account_id, CustomerName, account_type AS AccountType, balance AS Balance
FROM src_account JOIN dim_customer_load ON CustomerID = customer_id
WHERE status = 'active' AND CustomerName IS NOT NULL
