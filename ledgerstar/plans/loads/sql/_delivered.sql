SELECT 'excel' AS feed, 0 AS priority, * EXCLUDE (transaction_date), transaction_date AS date_value
FROM transaction_excel
UNION ALL BY NAME
SELECT 'csv' AS feed, 1 AS priority, * EXCLUDE (transaction_date), transaction_date AS date_text FROM transaction_csv
UNION ALL BY NAME
SELECT 'db' AS feed, 2 AS priority, * EXCLUDE (transaction_date), transaction_date AS date_text FROM transaction_db
