SELECT account_id AS AccountID, customer_id AS CustomerID, account_type AS AccountType, balance AS Balance,
       date_opened AS DateOpened, status AS Status,
       (length(account_type) > 50 OR length(status) > 20) IS NOT TRUE AS Fits
FROM src_account
