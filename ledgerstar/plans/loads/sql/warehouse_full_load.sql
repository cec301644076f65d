-- uses: dimensions_load, fact_transaction_load
SELECT TableName, Status, PublishedRows AS TotalRecords,
       CASE WHEN TableName = 'DimAccount' AND Status = 'loaded'
            THEN (SELECT sum(balance) FROM src_account) END AS ControlTotal
FROM dimensions_load
UNION ALL
SELECT 'FactTransaction',
       CASE WHEN (SELECT bool_and(Status = 'loaded') FROM dimensions_load) THEN 'loaded' ELSE 'skipped' END,
       count(*), sum(Amount)
FROM fact_transaction_load
WHERE (SELECT bool_and(Status = 'loaded') FROM dimensions_load)
