-- Both extracts in the dimension's form. DuckDB would upper-case ß to a single letter.
SELECT is_prior, customer_id AS CustomerID,
       upper(replace(customer_name, 'ß', 'SS')) AS CustomerName,
       upper(replace(address, 'ß', 'SS')) AS Address,
       upper(replace(city_name, 'ß', 'SS')) AS CityName,
       upper(replace(state_name, 'ß', 'SS')) AS StateName,
       age AS Age,
       upper(replace(gender, 'ß', 'SS')) AS Gender,
       email AS Email
FROM (SELECT false AS is_prior, * FROM src_customer UNION ALL SELECT true, * FROM src_customer_prior)
LEFT JOIN src_city USING (city_id)
LEFT JOIN src_state USING (state_id)
