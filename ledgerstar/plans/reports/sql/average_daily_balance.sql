-- uses: _posted, _days
WITH moves AS (
    SELECT account_id, greatest(day, DATE '2023-02-01') AS day, sum(change) AS change FROM _posted GROUP BY 1, 2
),
closings AS (
    SELECT account_id, balance + coalesce(sum(change) OVER (PARTITION BY account_id ORDER BY day), 0) AS closing
    FROM (
        SELECT account_id, balance, unnest((SELECT list(day) FROM _days)) AS day
        FROM src_account WHERE balance IS NOT NULL
    )
    LEFT JOIN moves USING (account_id, day)
)
SELECT account_id,
       CAST(sign(sum(closing)) * ((CAST(abs(sum(closing)) * 200 AS HUGEINT) + 365) // 730) AS DECIMAL(36, 0))
           * 0.01 AS average_balance,
       min(closing) AS lowest_balance, max(closing) AS highest_balance,
       CAST(count(*) FILTER (closing < 0) AS INTEGER) AS days_negative
FROM closings
GROUP BY account_id
