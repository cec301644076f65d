-- uses: _converted
SELECT *,
       transaction_id IS NULL
           OR row_number() OVER (PARTITION BY transaction_id ORDER BY priority, row_no) = 1 AS is_first,
       CASE WHEN transaction_id IS NULL OR account_id IS NULL OR branch_id IS NULL THEN 'ID_NULL'
            WHEN transaction_date IS NULL THEN 'DATE_INVALID'
            WHEN year(transaction_date) NOT BETWEEN 1753 AND 9999 THEN 'DATE_RANGE'
            WHEN amount IS NULL THEN 'AMOUNT_INVALID'
            WHEN length(transaction_type) > 50 THEN 'TYPE_TOO_LONG'
            WHEN account_id NOT IN (SELECT account_id FROM src_account) THEN 'ACCOUNT_FK'
            WHEN branch_id NOT IN (SELECT branch_id FROM src_branch) THEN 'BRANCH_FK'
       END AS reason
FROM _converted
