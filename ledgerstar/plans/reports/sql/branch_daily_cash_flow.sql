-- uses: _posted
SELECT branch_id, day, branch_name, count(*) AS transactions,
       coalesce(sum(amount) FILTER (transaction_type = 'Deposit'), 0) AS deposits,
       coalesce(sum(amount) FILTER (transaction_type = 'Withdrawal'), 0) AS withdrawals,
       coalesce(sum(amount) FILTER (transaction_type = 'Transfer'), 0) AS transfers,
       coalesce(sum(amount) FILTER (transaction_type = 'Payment'), 0) AS payments,
       coalesce(sum(amount), 0) - deposits - withdrawals - transfers - payments AS other_amount,
       sum(change) AS net_flow
FROM _posted LEFT JOIN src_branch USING (branch_id)
GROUP BY branch_id, day, branch_name
