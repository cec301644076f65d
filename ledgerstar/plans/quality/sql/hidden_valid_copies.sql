-- uses: _judged
SELECT transaction_id, bad.reason, bad.feed AS bad_feed, bad.row_no AS bad_row_no, good.feed AS good_feed,
       good.row_no AS good_row_no
FROM _judged bad JOIN _judged good USING (transaction_id)
WHERE bad.is_first AND bad.reason IS NOT NULL AND good.reason IS NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY good.priority, good.row_no) = 1
