-- uses: _reported_accounts, _posted
SELECT CustomerName, AccountType, Balance, Balance - coalesce(sum(change), 0) AS CurrentBalance
FROM _reported_accounts LEFT JOIN _posted USING (account_id)
GROUP BY CustomerName, AccountType, Balance
ORDER BY AccountType NULLS FIRST
