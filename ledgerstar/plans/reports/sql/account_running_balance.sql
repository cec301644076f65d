-- uses: _posted
SELECT transaction_id, account_id, transaction_date, row_number() OVER in_order AS seq_no, change AS balance_change,
       balance + sum(change) OVER in_order AS running_balance
FROM _posted JOIN src_account USING (account_id)
WINDOW in_order AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id)
