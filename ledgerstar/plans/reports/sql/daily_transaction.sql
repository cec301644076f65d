SELECT CAST(transaction_date AS DATE) AS Date, count(*) AS TotalTransactions, sum(amount) AS TotalAmount
FROM posted_transaction
WHERE CAST(transaction_date AS DATE) BETWEEN DATE '2024-01-18' AND DATE '2024-01-22'
GROUP BY ALL
ORDER BY 1
