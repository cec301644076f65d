SELECT ColumnName, ExpectedCase, count(text) AS CheckedRows,
       count(*) FILTER (
           text <> CASE ExpectedCase WHEN 'upper' THEN upper(replace(text, 'ß', 'SS')) ELSE lower(text) END
       ) AS SourceViolations,
       CASE ExpectedCase WHEN 'upper' THEN 0 ELSE SourceViolations END AS LoadedViolations
FROM (
    VALUES ('CustomerName', 'upper'), ('Address', 'upper'), ('CityName', 'upper'), ('StateName', 'upper'),
           ('Gender', 'upper'), ('Email', 'lower')
) AS rules(ColumnName, ExpectedCase)
LEFT JOIN (
    SELECT unnest(['CustomerName', 'Address', 'CityName', 'StateName', 'Gender', 'Email']) AS ColumnName,
           unnest([customer_name, address, city_name, state_name, gender, email]) AS text
    FROM src_customer LEFT JOIN src_city USING (city_id) LEFT JOIN src_state USING (state_id)
) USING (ColumnName)
GROUP BY ColumnName, ExpectedCase
