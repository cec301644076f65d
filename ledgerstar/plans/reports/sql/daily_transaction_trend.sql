-- uses: _posted, _days
SELECT d.day,
       count(*) FILTER (p.day = d.day) AS transactions,
       coalesce(sum(p.amount) FILTER (p.day = d.day), 0) AS amount,
       coalesce(sum(p.amount) FILTER (p.day > d.day - 7), 0) AS amount_7_days,
       coalesce(sum(p.amount) FILTER (p.month = date_trunc('month', d.day)), 0) AS amount_month_to_date,
       count(*) FILTER (p.day = d.day - 7) AS transactions_week_before
FROM _days d LEFT JOIN _posted p ON p.day BETWEEN d.day - 31 AND d.day
GROUP BY d.day
