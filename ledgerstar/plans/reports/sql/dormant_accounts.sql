SELECT a.account_id, customer_id, balance, max(transaction_date) AS last_transaction_at,
       CAST(DATE '2024-02-01' - coalesce(CAST(last_transaction_at AS DATE), date_opened) AS INTEGER) AS idle_days
FROM src_account a
LEFT JOIN posted_transaction p ON p.account_id = a.account_id AND transaction_date < TIMESTAMP '2024-02-01'
WHERE status = 'active' AND (date_opened >= DATE '2023-08-05') IS NOT TRUE
GROUP BY a.account_id, customer_id, balance, date_opened
HAVING (last_transaction_at >= TIMESTAMP '2023-08-05') IS NOT TRUE
