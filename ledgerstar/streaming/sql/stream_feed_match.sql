SELECT c.row_no AS csv_row_no, d.row_no AS db_row_no, c.transaction_id,
       CASE WHEN d.row_no IS NOT NULL THEN c.account_id IS NOT DISTINCT FROM d.account_id END AS same_account,
       CASE WHEN d.row_no IS NOT NULL THEN c.branch_id IS NOT DISTINCT FROM d.branch_id END AS same_branch
FROM transaction_csv c
LEFT JOIN transaction_db d
  ON d.transaction_id = c.transaction_id
 AND d.received_at BETWEEN c.received_at - INTERVAL 24 HOUR AND c.received_at + INTERVAL 24 HOUR
