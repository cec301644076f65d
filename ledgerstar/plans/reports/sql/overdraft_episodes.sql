-- uses: account_running_balance
WITH followed AS (
    SELECT *, lead(transaction_date) OVER (PARTITION BY account_id ORDER BY seq_no) AS next_date
    FROM account_running_balance
),
overdrawn AS (
    SELECT *, seq_no - row_number() OVER (PARTITION BY account_id ORDER BY seq_no) AS run
    FROM followed WHERE running_balance < 0
)
SELECT account_id, first(transaction_id ORDER BY seq_no) AS first_transaction_id, min(transaction_date) AS started_at,
       last(next_date ORDER BY seq_no) AS recovered_at, count(*) AS transactions, min(running_balance) AS lowest_balance
FROM overdrawn
GROUP BY account_id, run
