-- uses: _posted
SELECT account_id, count(*) AS transactions, balance - sum(change) AS current_balance,
       last(transaction_id ORDER BY transaction_date, transaction_id) AS last_transaction_id,
       max(transaction_date) AS last_transaction_at
FROM _posted JOIN src_account USING (account_id)
WHERE status = 'active'
GROUP BY account_id, balance
