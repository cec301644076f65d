-- uses: _posted
WITH owned AS (SELECT * FROM _posted JOIN src_account USING (account_id)),
holdings AS (
    SELECT customer_id, count(account_id) AS accounts, count(*) FILTER (status = 'active') AS active_accounts,
           coalesce(sum(balance), 0) AS stored_balance
    FROM src_customer LEFT JOIN src_account USING (customer_id)
    GROUP BY customer_id
),
activity AS (
    SELECT customer_id, count(transaction_id) AS transactions, coalesce(sum(change), 0) AS net_change,
           min(transaction_date) AS first_at, max(transaction_date) AS last_at, count(DISTINCT day) AS active_days
    FROM src_customer LEFT JOIN owned USING (customer_id)
    GROUP BY customer_id
),
favourites AS (
    SELECT customer_id, branch_id AS usual_branch_id
    FROM owned
    GROUP BY customer_id, branch_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, branch_id) = 1
)
SELECT * FROM holdings JOIN activity USING (customer_id) LEFT JOIN favourites USING (customer_id)
