-- uses: _posted
WITH RECURSIVE moves AS (
    SELECT account_id, greatest(month, DATE '2023-02-01') AS month, sum(change) AS change FROM _posted GROUP BY 1, 2
),
accrued(account_id, month, interest, closing_balance) AS (
    SELECT account_id, DATE '2023-01-01', CAST(0 AS DECIMAL(38, 2)), CAST(balance AS DECIMAL(38, 2))
    FROM src_account
    WHERE account_type = 'saving' AND status = 'active' AND balance IS NOT NULL
    UNION ALL
    SELECT account_id, month, round(greatest(base, 0) * 0.0025, 2), base + round(greatest(base, 0) * 0.0025, 2)
    FROM (
        SELECT a.account_id, CAST(a.month + INTERVAL 1 MONTH AS DATE) AS month,
               closing_balance + coalesce(change, 0) AS base
        FROM accrued a LEFT JOIN moves m ON m.account_id = a.account_id AND m.month = a.month + INTERVAL 1 MONTH
        WHERE a.month < DATE '2024-01-01'
    )
)
SELECT * FROM accrued WHERE month >= DATE '2023-02-01'
