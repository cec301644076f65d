WITH totals AS (
    SELECT transaction_id, account_id, amount, coalesce(abs(amount), 0) AS size,
           sum(size) OVER (ORDER BY transaction_id) AS running_total
    FROM posted_transaction
),
points AS (SELECT (2 * k + 1) * (SELECT sum(size) FROM totals) AS at_2000_times FROM range(1000) AS numbers(k))
SELECT transaction_id, account_id, amount, running_total, CAST(count(*) AS INTEGER) AS hits
FROM totals JOIN points ON at_2000_times > 2000 * (running_total - size) AND at_2000_times <= 2000 * running_total
GROUP BY ALL
