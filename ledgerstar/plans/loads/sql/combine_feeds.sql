-- uses: _converted
SELECT feed, row_no, priority, transaction_id, account_id, transaction_date, amount, transaction_type, branch_id
FROM _converted
