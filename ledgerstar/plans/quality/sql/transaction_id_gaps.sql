-- uses: _delivered
SELECT CAST(id + 1 AS BIGINT) AS gap_start, CAST(next_id - 1 AS BIGINT) AS gap_end,
       CAST(next_id - id - 1 AS DECIMAL(20, 0)) AS missing_ids
FROM (
    SELECT CAST(transaction_id AS HUGEINT) AS id, lead(id) OVER (ORDER BY id) AS next_id
    FROM (SELECT transaction_id FROM posted_transaction UNION SELECT transaction_id FROM _delivered)
    WHERE transaction_id IS NOT NULL
)
WHERE next_id > id + 1
