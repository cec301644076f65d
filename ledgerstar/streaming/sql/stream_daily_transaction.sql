SELECT CAST(transaction_date AS DATE) AS Date, count(*) AS TotalTransactions, sum(amount) AS TotalAmount
FROM posted_transaction
GROUP BY ALL
