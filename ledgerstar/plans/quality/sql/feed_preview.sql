-- uses: _delivered
SELECT feed, CAST(row_number() OVER (PARTITION BY feed ORDER BY row_no) AS INTEGER) AS position, row_no, transaction_id,
       date_text, date_value, count(*) OVER (PARTITION BY feed) AS feed_rows
FROM _delivered
QUALIFY position <= 10
