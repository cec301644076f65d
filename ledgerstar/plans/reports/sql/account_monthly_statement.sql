-- uses: _posted, _months
SELECT a.account_id, m.month, count(*) FILTER (p.month = m.month) AS transactions,
       balance + coalesce(sum(change) FILTER (p.month < m.month), 0) AS opening_balance,
       coalesce(sum(money_in) FILTER (p.month = m.month), 0) AS deposits,
       coalesce(sum(money_out) FILTER (p.month = m.month), 0) AS outgoings,
       opening_balance + deposits - outgoings AS closing_balance
FROM src_account a
JOIN _months m ON coalesce(date_opened, m.month) <= last_day(m.month)
LEFT JOIN _posted p ON p.account_id = a.account_id
GROUP BY a.account_id, m.month, balance
