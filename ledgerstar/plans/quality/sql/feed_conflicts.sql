-- uses: _converted
SELECT transaction_id, count(*) AS copies,
       count(DISTINCT [account_id]) > 1 AS account_differs,
       count(DISTINCT [transaction_date]) > 1 AS date_differs,
       count(DISTINCT [amount]) > 1 AS amount_differs,
       count(DISTINCT [transaction_type]) > 1 AS type_differs,
       count(DISTINCT [branch_id]) > 1 AS branch_differs,
       CAST(max(amount) AS DECIMAL(38, 2)) - min(amount) AS amount_spread
FROM _converted
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING account_differs OR date_differs OR amount_differs OR type_differs OR branch_differs
