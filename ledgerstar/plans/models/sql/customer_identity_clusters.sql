-- uses: _comparable_customers
WITH RECURSIVE holdings AS (
    SELECT *
    FROM (
        SELECT customer_id, [email] AS identifier FROM _comparable_customers WHERE email IS NOT NULL
        UNION ALL
        SELECT customer_id, [name, address] FROM _comparable_customers WHERE name IS NOT NULL AND address IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY identifier) <= 20
),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM src_customer
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN holdings a ON a.customer_id = r.other JOIN holdings b USING (identifier)
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id
