-- uses: csv_feed_ingest
SELECT file_name, count(line_no) AS data_lines, count(line_no) FILTER (problem IS NULL) AS good_lines,
       count(*) FILTER (problem = 'FIELDS') AS field_problems, count(*) FILTER (problem = 'NUMBER') AS number_problems,
       count(DISTINCT transaction_id) AS distinct_transactions
FROM (SELECT DISTINCT file_name FROM csv_landing) LEFT JOIN csv_feed_ingest USING (file_name)
GROUP BY file_name
