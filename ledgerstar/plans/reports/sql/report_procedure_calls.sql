-- uses: fact_transaction_load, _reported_accounts
WITH days AS (
    SELECT CAST(TransactionDate AS DATE) AS day, sum(Amount) AS total FROM fact_transaction_load GROUP BY ALL
),
balances AS (
    SELECT CustomerName,
           Balance - coalesce(sum(CASE WHEN TransactionType = 'Deposit' THEN Amount ELSE -Amount END), 0) AS total
    FROM _reported_accounts LEFT JOIN fact_transaction_load ON AccountID = account_id
    GROUP BY CustomerName, AccountType, Balance
)
SELECT call_no, 'DailyTransaction' AS report, count(day) AS result_rows, sum(total) AS total
FROM (
    VALUES (1, DATE '2024-01-18', DATE '2024-01-22'), (2, DATE '2024-01-20', DATE '2024-01-20'),
           (3, DATE '2024-02-01', DATE '2024-02-01'), (4, DATE '2024-01-22', DATE '2024-01-18')
) AS calls(call_no, start_date, end_date)
LEFT JOIN days ON day BETWEEN start_date AND end_date
GROUP BY call_no
UNION ALL
SELECT call_no, 'BalancePerCustomer', count(CustomerName), sum(total)
FROM (VALUES (5, 'shelly'), (6, 'shel'), (7, 'nonexistent'), (8, ''), (9, NULL)) AS calls(call_no, name)
LEFT JOIN balances ON contains(CustomerName, upper(name))
GROUP BY call_no
