-- uses: _customer_extracts
WITH earlier AS (SELECT * EXCLUDE (is_prior) FROM _customer_extracts WHERE is_prior),
later AS (SELECT * EXCLUDE (is_prior) FROM _customer_extracts WHERE NOT is_prior)
SELECT n.CustomerID, 'update' AS MergeAction,
       concat_ws(
           ',',
           CASE WHEN n.CustomerName IS DISTINCT FROM o.CustomerName THEN 'CustomerName' END,
           CASE WHEN n.Address IS DISTINCT FROM o.Address THEN 'Address' END,
           CASE WHEN n.CityName IS DISTINCT FROM o.CityName THEN 'CityName' END,
           CASE WHEN n.StateName IS DISTINCT FROM o.StateName THEN 'StateName' END,
           CASE WHEN n.Age IS DISTINCT FROM o.Age THEN 'Age' END,
           CASE WHEN n.Gender IS DISTINCT FROM o.Gender THEN 'Gender' END,
           CASE WHEN n.Email IS DISTINCT FROM o.Email THEN 'Email' END
       ) AS ChangedColumns,
       n.* EXCLUDE (CustomerID)
FROM later n JOIN earlier o USING (CustomerID)
WHERE ChangedColumns <> ''
UNION ALL SELECT CustomerID, 'insert', NULL, * EXCLUDE (CustomerID) FROM later ANTI JOIN earlier USING (CustomerID)
UNION ALL SELECT CustomerID, 'delete', NULL, * EXCLUDE (CustomerID) FROM earlier ANTI JOIN later USING (CustomerID)
