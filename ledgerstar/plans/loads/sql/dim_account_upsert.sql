-- uses: _latest_changes
SELECT account_id AS AccountID, customer_id AS CustomerID, account_type AS AccountType, balance AS Balance,
       date_opened AS DateOpened, status AS Status, change_id AS LastChangeID
FROM _latest_changes
WHERE op <> 'D'
UNION ALL
SELECT account_id, customer_id, account_type, balance, date_opened, status, NULL
FROM src_account
WHERE account_id NOT IN (SELECT account_id FROM account_change)
