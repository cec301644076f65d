-- uses: _delivered
SELECT in_excel, in_csv, in_db, count(*) AS transactions, CAST(sum(copies) AS BIGINT) AS feed_rows
FROM (
    SELECT bool_or(feed = 'excel') AS in_excel, bool_or(feed = 'csv') AS in_csv, bool_or(feed = 'db') AS in_db,
           count(*) AS copies
    FROM _delivered
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
)
GROUP BY ALL
