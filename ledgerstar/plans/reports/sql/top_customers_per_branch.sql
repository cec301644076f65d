-- uses: dim_customer_load
WITH volumes AS (
    SELECT branch_id, customer_id, CustomerName AS customer_name, count(*) AS transactions,
           coalesce(sum(abs(amount)), 0) AS volume
    FROM posted_transaction JOIN src_account USING (account_id) JOIN dim_customer_load ON CustomerID = customer_id
    GROUP BY ALL
)
SELECT branch_id,
       CAST(row_number() OVER (PARTITION BY branch_id ORDER BY volume DESC, customer_id) AS INTEGER) AS position,
       customer_id, customer_name, transactions, volume,
       CAST(volume AS DOUBLE) / nullif(CAST(sum(volume) OVER (PARTITION BY branch_id) AS DOUBLE), 0) AS share
FROM volumes
QUALIFY position <= 5
