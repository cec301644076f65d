SELECT transaction_id, lag(transaction_id) OVER alike AS previous_id, account_id, transaction_date, amount
FROM posted_transaction
WHERE amount IS NOT NULL
WINDOW alike AS (PARTITION BY account_id, branch_id, amount, transaction_type ORDER BY transaction_date, transaction_id)
QUALIFY lag(transaction_date) OVER alike >= transaction_date - INTERVAL 60 SECOND
