-- uses: dim_branch_load, dim_account_load, dim_customer_load
SELECT TableName,
       CASE WHEN sum(MisfitRows) OVER (ORDER BY place) > MisfitRows THEN 'skipped'
            WHEN MisfitRows > 0 THEN 'refused' ELSE 'loaded' END AS Status,
       SourceRows, MisfitRows,
       CASE WHEN Status = 'loaded' THEN SourceRows ELSE 0 END AS PublishedRows
FROM (
    SELECT 1 AS place, 'DimBranch' AS TableName, count(*) AS SourceRows, count(*) FILTER (NOT Fits) AS MisfitRows
    FROM dim_branch_load
    UNION ALL SELECT 2, 'DimAccount', count(*), count(*) FILTER (NOT Fits) FROM dim_account_load
    UNION ALL SELECT 3, 'DimCustomer', count(*), count(*) FILTER (NOT Fits) FROM dim_customer_load
)
