SELECT account_id, time_bucket(INTERVAL 15 MINUTE, transaction_date) - to_minutes(earlier) AS period_start,
       count(*) AS withdrawals, coalesce(sum(amount), 0) AS amount
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM posted_transaction WHERE transaction_type = 'Withdrawal')
GROUP BY ALL
HAVING count(*) >= 5
