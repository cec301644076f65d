-- uses: _delivered, _date_readings
SELECT d.* REPLACE (
           try_cast(CAST(amount AS VARCHAR) AS DECIMAL(15, 2)) AS amount,
           CASE WHEN feed = 'csv' AND transaction_type IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
                THEN NULL ELSE transaction_type END AS transaction_type
       ),
       coalesce(date_value, parsed_date) AS transaction_date,
       CASE WHEN date_value IS NOT NULL THEN 'typed' ELSE coalesce(r.layout, 'none') END AS layout
FROM _delivered d LEFT JOIN _date_readings r ON d.date_text = r.text
