-- uses: warehouse_null_check, orphan_keys, dim_customer_load, fact_transaction_load
SELECT *, failing_rows = 0 AS passed
FROM (
    SELECT lower(TableName[4:]) || '_nulls' AS check_name, RecordCount AS checked_rows, NullNames AS failing_rows
    FROM warehouse_null_check WHERE TableName LIKE 'Dim%'
    UNION ALL
    SELECT 'fact_nulls', count(*), count(*) FILTER (Amount IS NULL OR TransactionType IS NULL)
    FROM fact_transaction_load
    UNION ALL
    SELECT 'customer_case', count(*), count(*) FILTER (
        CustomerName <> upper(CustomerName) OR Address <> upper(Address) OR CityName <> upper(CityName)
        OR StateName <> upper(StateName) OR Gender <> upper(Gender) OR Email <> lower(Email)
    ) FROM dim_customer_load
    UNION ALL
    SELECT 'duplicate_transaction', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(*) OVER (PARTITION BY TransactionID) AS copies FROM fact_transaction_load)
    UNION ALL
    SELECT 'missing_account', count(*), count(*) FILTER (account_id IS NULL)
    FROM fact_transaction_load LEFT JOIN src_account ON account_id = AccountID
    UNION ALL
    SELECT 'missing_customer', count(*), (SELECT count(*) FROM orphan_keys WHERE Issue = 'Missing CustomerID')
    FROM src_account
)
