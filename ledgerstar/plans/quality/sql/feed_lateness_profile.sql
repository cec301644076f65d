-- uses: _converted
SELECT feed, received_day, count(*) AS row_count, count(*) FILTER (lag IS NULL) AS undated,
       count(*) FILTER (lag < 0) AS future,
       count(*) FILTER (lag IN (0, 1)) AS on_time, count(*) FILTER (lag BETWEEN 2 AND 7) AS late,
       count(*) FILTER (lag >= 8) AS very_late, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (
    SELECT feed, CAST(received_at AS DATE) AS received_day, received_day - CAST(transaction_date AS DATE) AS lag
    FROM _converted
)
GROUP BY ALL
