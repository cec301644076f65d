-- uses: _delivered
SELECT transaction_id AS TransactionID, count(*) AS DuplicateCount, CAST(count(DISTINCT feed) AS INTEGER) AS FeedCount
FROM _delivered
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
