-- uses: _converted
SELECT feed, layout, count(*) AS row_count, min(transaction_date) AS earliest, max(transaction_date) AS latest,
       first(date_text ORDER BY row_no) AS example
FROM _converted
GROUP BY ALL
