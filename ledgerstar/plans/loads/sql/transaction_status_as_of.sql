-- uses: fact_transaction_load
SELECT TransactionID, AccountID, TransactionDate, c.change_id AS ChangeID,
       CASE WHEN c.op IS NULL THEN a.status WHEN c.op = 'D' THEN 'deleted' ELSE c.status END AS StatusThen,
       StatusThen IS NOT DISTINCT FROM 'active' AS WasActive
FROM fact_transaction_load t
JOIN src_account a ON a.account_id = t.AccountID
ASOF LEFT JOIN (
    SELECT * FROM account_change
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) = 1
) c ON c.account_id = t.AccountID AND c.changed_at <= t.TransactionDate
