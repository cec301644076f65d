-- uses: dim_customer_load
WITH spellings(TableName, ColumnName, Spelling) AS (
    SELECT 'DimAccount', 'AccountType', account_type FROM src_account
    UNION ALL SELECT 'DimAccount', 'Status', status FROM src_account
    UNION ALL SELECT 'DimCustomer', 'Gender', Gender FROM dim_customer_load
    UNION ALL SELECT 'FactTransaction', 'TransactionType', transaction_type FROM posted_transaction
)
SELECT *, first_value(Spelling) OVER alike AS UsualSpelling
FROM (SELECT *, count(*) AS RowCount FROM spellings GROUP BY ALL)
WINDOW alike AS (PARTITION BY ColumnName, lower(trim(Spelling, ' ')) ORDER BY RowCount DESC, Spelling)
QUALIFY Spelling <> UsualSpelling
