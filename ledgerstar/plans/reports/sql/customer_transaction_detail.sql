-- uses: _reported_accounts, _posted
SELECT CustomerName, AccountType, Balance AS InitialBalance, transaction_type AS TransactionType, amount AS Amount,
       CASE WHEN amount IS NOT NULL THEN change END AS BalanceChange
FROM _reported_accounts LEFT JOIN _posted USING (account_id)
WHERE contains(CustomerName, 'SHELLY')
ORDER BY AccountType NULLS FIRST, transaction_date NULLS FIRST
