-- uses: _converted
SELECT feed, date_trunc('hour', received_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (transaction_id IS NULL OR c.account_id IS NULL OR c.branch_id IS NULL) AS null_ids,
       count(*) FILTER ((year(transaction_date) BETWEEN 1753 AND 9999) IS NOT TRUE) AS bad_dates,
       count(*) FILTER (amount IS NULL) AS bad_amounts,
       count(*) FILTER (length(transaction_type) > 50) AS long_types,
       count(c.account_id) - count(a.account_id) AS unknown_accounts,
       count(c.branch_id) - count(b.branch_id) AS unknown_branches
FROM _converted c
LEFT JOIN src_account a ON a.account_id = c.account_id LEFT JOIN src_branch b ON b.branch_id = c.branch_id
GROUP BY 1, 2
