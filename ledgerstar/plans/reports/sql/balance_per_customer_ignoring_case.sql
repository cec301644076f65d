-- uses: dim_customer_load
SELECT min(CustomerName) AS CustomerName, min(account_type) AS AccountType, balance AS Balance,
       balance - coalesce(sum(if(rtrim(upper(transaction_type), ' ') = 'DEPOSIT', amount, -amount)), 0)
           AS CurrentBalance
FROM src_account
JOIN dim_customer_load ON CustomerID = customer_id
LEFT JOIN posted_transaction USING (account_id)
WHERE rtrim(upper(status), ' ') = 'ACTIVE' AND contains(CustomerName, 'SHELLY')
GROUP BY rtrim(CustomerName, ' '), rtrim(upper(replace(account_type, 'ß', 'SS')), ' '), balance
