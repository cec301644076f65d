-- uses: _converted, _date_readings, _date_guesses
WITH firsts AS (
    SELECT * FROM (
        SELECT * FROM _converted
        UNION ALL BY NAME
        SELECT 3 AS priority, row_no, transaction_id, account_id, text AS date_text, parsed_date AS transaction_date,
               try_cast(CAST(amount AS VARCHAR) AS DECIMAL(15, 2)) AS amount, transaction_type, branch_id
        FROM transaction_manual LEFT JOIN _date_readings ON text = transaction_date
    )
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY priority, row_no) = 1
)
SELECT transaction_id AS TransactionID, account_id AS AccountID,
       coalesce(transaction_date, guessed_date) AS TransactionDate, amount AS Amount,
       transaction_type AS TransactionType, branch_id AS BranchID, transaction_date IS NULL AS DateGuessed
FROM firsts LEFT JOIN _date_guesses ON text = date_text
WHERE year(TransactionDate) BETWEEN 1753 AND 9999 AND amount IS NOT NULL AND (length(transaction_type) > 50) IS NOT TRUE
  AND account_id IN (SELECT account_id FROM src_account) AND branch_id IN (SELECT branch_id FROM src_branch)
