-- uses: balance_per_customer_all
SELECT * FROM balance_per_customer_all WHERE contains(CustomerName, 'SHELLY') ORDER BY AccountType NULLS FIRST
