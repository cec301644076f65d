-- uses: _converted, _date_readings, csv_feed_ingest, dim_account_upsert, dim_customer_snapshot_merge
WITH candidates AS (
    SELECT * FROM (
        SELECT * FROM _converted
        UNION ALL BY NAME
        SELECT 1 AS priority, file_name, line_no AS row_no, transaction_id, account_id, parsed_date AS transaction_date,
               try_cast(CAST(amount AS VARCHAR) AS DECIMAL(15, 2)) AS amount, transaction_type, branch_id
        FROM csv_feed_ingest LEFT JOIN _date_readings ON text = transaction_date
        WHERE problem IS NULL
    )
    QUALIFY transaction_id IS NULL
        OR row_number() OVER (PARTITION BY transaction_id ORDER BY priority, file_name NULLS FIRST, row_no) = 1
),
incoming AS (
    SELECT transaction_id, account_id, transaction_date, amount, transaction_type, branch_id
    FROM candidates
    WHERE transaction_id IS NOT NULL AND year(transaction_date) BETWEEN 1753 AND 9999 AND amount IS NOT NULL
      AND (length(transaction_type) > 50) IS NOT TRUE
      AND account_id IN (SELECT AccountID FROM dim_account_upsert) AND branch_id IN (SELECT branch_id FROM src_branch)
),
facts AS (
    SELECT * FROM incoming UNION ALL SELECT * FROM posted_transaction ANTI JOIN incoming USING (transaction_id)
),
accounts AS (SELECT * EXCLUDE (LastChangeID) FROM dim_account_upsert)
SELECT 'FactTransaction' AS TableName,
       count(*) - (SELECT count(*) FROM posted_transaction) AS Inserted,
       (SELECT count(*) FROM (FROM posted_transaction EXCEPT FROM facts)) AS Updated,
       0 AS Deleted,
       (SELECT count(*) FROM candidates) - (SELECT count(*) FROM incoming) AS Rejected,
       count(*) AS TotalRecords, sum(amount) AS ControlTotal
FROM facts
UNION ALL
SELECT 'DimAccount',
       (SELECT count(*) FROM accounts ANTI JOIN src_account ON AccountID = account_id),
       (SELECT count(*) FROM (FROM accounts EXCEPT FROM src_account) SEMI JOIN src_account ON AccountID = account_id),
       (SELECT count(*) FROM src_account ANTI JOIN accounts ON AccountID = account_id),
       0, count(*), sum(Balance)
FROM accounts
UNION ALL
SELECT 'DimCustomer', count(*) FILTER (MergeAction = 'insert'), count(*) FILTER (MergeAction = 'update'),
       count(*) FILTER (MergeAction = 'delete'), 0, (SELECT count(*) FROM src_customer), NULL
FROM dim_customer_snapshot_merge
