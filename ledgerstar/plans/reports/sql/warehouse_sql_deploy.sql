-- uses: fact_transaction_load, _reported_accounts
WITH stages(stage) AS (VALUES (1), (2)),
facts AS (SELECT 1 AS stage, * FROM posted_transaction UNION ALL SELECT 2, * FROM fact_transaction_load),
returned(stage, object_name, value) AS (
    SELECT stage, 'DimBranch', NULL FROM stages, src_branch
    UNION ALL SELECT stage, 'DimAccount', balance FROM stages, src_account
    UNION ALL SELECT stage, 'DimCustomer', NULL FROM stages, src_customer
    UNION ALL SELECT stage, 'FactTransaction', amount FROM facts
    UNION ALL
    SELECT stage, 'DailyTransaction', sum(amount)
    FROM facts
    WHERE CAST(transaction_date AS DATE) BETWEEN DATE '2024-01-18' AND DATE '2024-01-22'
    GROUP BY stage, CAST(transaction_date AS DATE)
    UNION ALL
    SELECT stage, 'BalancePerCustomer',
           Balance - coalesce(sum(CASE WHEN transaction_type = 'Deposit' THEN amount ELSE -amount END), 0)
    FROM (SELECT * FROM stages, _reported_accounts) LEFT JOIN facts USING (stage, account_id)
    WHERE contains(CustomerName, 'SHELLY')
    GROUP BY stage, CustomerName, AccountType, Balance
),
objects AS (
    SELECT stage, unnest(
        ['DimBranch', 'DimAccount', 'DimCustomer', 'FactTransaction', 'DailyTransaction', 'BalancePerCustomer']
    ) AS object_name
    FROM stages
)
SELECT stage, object_name, count(returned.stage) AS result_rows, sum(value) AS total
FROM objects LEFT JOIN returned USING (stage, object_name)
GROUP BY ALL
