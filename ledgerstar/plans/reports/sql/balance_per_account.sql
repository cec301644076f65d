-- uses: _reported_accounts, _posted
SELECT account_id, count(transaction_id) AS transactions,
       coalesce(sum(money_in), 0) AS deposits, coalesce(sum(money_out), 0) AS outgoings,
       balance - deposits + outgoings AS report_balance, balance + deposits - outgoings AS forward_balance,
       account_id IN (
           SELECT account_id
           FROM _reported_accounts QUALIFY count(*) OVER (PARTITION BY CustomerName, AccountType, Balance) > 1
       ) AS merged_in_report
FROM src_account LEFT JOIN _posted USING (account_id)
GROUP BY account_id, balance
