-- uses: dim_branch_load, dim_account_load, dim_customer_load
WITH offered(place, TableName, Fits, value, reason) AS (
    SELECT 1, 'DimBranch', Fits, NULL, NULL FROM dim_branch_load
    UNION ALL SELECT 2, 'DimAccount', Fits, Balance, NULL FROM dim_account_load
    UNION ALL SELECT 3, 'DimCustomer', Fits, NULL, NULL FROM dim_customer_load
    UNION ALL
    SELECT 4, 'FactTransaction', true, amount,
           CASE WHEN year(transaction_date) NOT BETWEEN 1753 AND 9999 THEN 'DATE_RANGE'
                WHEN length(transaction_type) > 50 THEN 'TYPE_TOO_LONG'
                WHEN account_id NOT IN (SELECT account_id FROM src_account) THEN 'ACCOUNT_FK'
                WHEN branch_id NOT IN (SELECT branch_id FROM src_branch) THEN 'BRANCH_FK'
           END
    FROM posted_transaction
)
SELECT TableName,
       CASE WHEN place = refused THEN 'REFUSED' WHEN place > refused THEN 'SKIPPED'
            ELSE coalesce(reason, 'ACCEPTED') END AS Outcome,
       count(*) AS RecordCount, sum(value) AS ControlTotal
FROM offered, (SELECT min(place) AS refused FROM offered WHERE NOT Fits)
GROUP BY ALL
