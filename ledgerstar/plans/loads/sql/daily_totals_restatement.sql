-- uses: fact_incremental_merge
SELECT CAST(moment AS DATE) AS day,
       count(*) FILTER (is_old) AS old_transactions, count(*) FILTER (NOT is_old) AS new_transactions,
       coalesce(sum(amount) FILTER (is_old), 0) AS old_amount,
       coalesce(sum(amount) FILTER (NOT is_old), 0) AS new_amount
FROM (
    SELECT true AS is_old, transaction_date AS moment, amount FROM posted_transaction
    UNION ALL SELECT false, TransactionDate, Amount FROM fact_incremental_merge
)
GROUP BY ALL
HAVING old_transactions <> new_transactions OR old_amount <> new_amount
