SELECT *, CAST(transaction_date AS DATE) AS day, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       CASE WHEN transaction_type = 'Deposit' THEN coalesce(amount, 0) ELSE 0 END AS money_in,
       CASE WHEN transaction_type = 'Deposit' THEN 0 ELSE coalesce(amount, 0) END AS money_out,
       CASE WHEN transaction_type = 'Deposit' THEN coalesce(amount, 0) ELSE -coalesce(amount, 0) END AS change
FROM posted_transaction
