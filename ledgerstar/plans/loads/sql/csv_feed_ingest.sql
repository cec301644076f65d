WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS bare,
           CASE WHEN line_no = 1 THEN regexp_replace(bare, '^\x{FEFF}', '') ELSE bare END AS text,
           CASE WHEN regexp_full_match(text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN
               list_transform(
                   regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                   lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               )
           END AS fields
    FROM csv_landing
),
picked AS (
    SELECT line.file_name, line.line_no, len(line.fields) = len(header.fields) AS well_formed,
           list_transform(
               ['transaction_id', 'account_id', 'transaction_date', 'amount', 'transaction_type', 'branch_id'],
               lambda name: line.fields[list_position(header.fields, name)]
           ) AS written,
           list_transform(
               written,
               lambda value:
                   CASE WHEN value NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN value END
           ) AS v
    FROM lines line LEFT JOIN lines header ON header.file_name = line.file_name AND header.line_no = 1
    WHERE line.line_no > 1 AND line.text <> ''
),
judged AS (
    SELECT *,
           CASE WHEN well_formed IS NOT TRUE THEN 'FIELDS'
                WHEN NOT regexp_full_match(v[4], '[+-]?\d+(\.\d+)?') OR len(list_filter(
                    [v[1], v[2], v[6]],
                    lambda id: id IS NOT NULL
                        AND NOT (regexp_full_match(id, '[+-]?\d+') AND try_cast(id AS BIGINT) IS NOT NULL)
                )) > 0 THEN 'NUMBER'
           END AS problem,
           CASE WHEN problem IS NULL THEN v END AS good
    FROM picked
)
SELECT file_name, line_no, CAST(good[1] AS BIGINT) AS transaction_id, CAST(good[2] AS BIGINT) AS account_id,
       good[3] AS transaction_date, CAST(good[4] AS DOUBLE) AS amount, good[5] AS transaction_type,
       CAST(good[6] AS BIGINT) AS branch_id, problem
FROM judged
