-- uses: dim_customer_load
SELECT CAST(grouping(gender, age_band, account_type) AS INTEGER) AS rolled_up, gender, age_band, account_type,
       count(*) AS transactions, coalesce(sum(amount), 0) AS amount, count(DISTINCT account_id) AS accounts
FROM (
    SELECT account_id, amount, account_type, Gender AS gender,
           CASE WHEN Age < 0 THEN NULL WHEN Age < 25 THEN '0-24' WHEN Age < 45 THEN '25-44' WHEN Age < 65 THEN '45-64'
                WHEN Age <= 120 THEN '65-120' END AS age_band
    FROM posted_transaction
    LEFT JOIN src_account USING (account_id) LEFT JOIN dim_customer_load ON CustomerID = customer_id
)
GROUP BY CUBE (gender, age_band, account_type)
HAVING count(*) > 0
