-- uses: _delivered
SELECT transaction_id, feed, row_no, account_id, amount, transaction_type, branch_id,
       count(*) OVER (PARTITION BY transaction_id) AS copies
FROM _delivered
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY priority, row_no) = 1
