-- uses: _posted
WITH cohorts AS (
    SELECT account_id, CAST(date_trunc('month', date_opened) AS DATE) AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_accounts
    FROM src_account
    WHERE date_opened IS NOT NULL
)
SELECT cohort, month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_open, cohort_accounts,
       count(DISTINCT account_id) AS active_accounts, active_accounts / cohort_accounts AS active_share
FROM cohorts JOIN _posted USING (account_id)
GROUP BY cohort, month, cohort_accounts
