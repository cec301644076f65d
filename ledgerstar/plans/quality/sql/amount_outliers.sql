SELECT transaction_id, account_id, transaction_type, amount,
       quantile_disc(abs(amount), 0.5) OVER usual AS typical_amount, count(*) OVER usual AS group_rows
FROM posted_transaction
WHERE amount IS NOT NULL
WINDOW usual AS (PARTITION BY account_id, transaction_type)
QUALIFY group_rows >= 10 AND typical_amount > 0 AND abs(amount) > 20 * typical_amount
