-- uses: _judged
SELECT feed, CASE WHEN is_first THEN coalesce(reason, 'LOADED') ELSE 'DUPLICATE' END AS outcome,
       count(*) AS row_count, sum(amount) AS amount
FROM _judged
GROUP BY ALL
