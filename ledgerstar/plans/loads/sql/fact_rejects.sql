-- uses: _judged
SELECT feed, row_no, transaction_id, account_id, branch_id, reason FROM _judged WHERE is_first AND reason IS NOT NULL
