WITH states AS (
    SELECT account_id, CAST(NULL AS TIMESTAMP) AS valid_from, struct_pack(customer_id, account_type, status) AS state
    FROM src_account
    UNION ALL
    SELECT account_id, changed_at, CASE WHEN op <> 'D' THEN struct_pack(customer_id, account_type, status) END
    FROM account_change
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM turns
)
SELECT account_id,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY valid_from NULLS FIRST) AS INTEGER) AS version,
       state.customer_id AS customer_id, state.account_type AS account_type, state.status AS status,
       valid_from, valid_to
FROM periods
WHERE state IS NOT NULL
