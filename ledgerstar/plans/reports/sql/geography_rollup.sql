-- uses: _posted, dim_customer_load
SELECT CASE grouping(month, StateName, CityName)
            WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'month' ELSE 'all' END AS level,
       month, StateName AS state_name, CityName AS city_name, count(*) AS transactions,
       coalesce(sum(amount), 0) AS amount,
       count(DISTINCT CustomerID) AS customers
FROM _posted LEFT JOIN src_account USING (account_id) LEFT JOIN dim_customer_load ON CustomerID = customer_id
GROUP BY ROLLUP (month, StateName, CityName)
HAVING count(*) > 0
