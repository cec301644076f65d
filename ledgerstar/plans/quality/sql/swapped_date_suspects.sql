-- uses: _converted
SELECT feed, row_no, transaction_id, date_text, transaction_date AS parsed_date,
       try(make_date(year(parsed_date), day(parsed_date), month(parsed_date)))
           + CAST(parsed_date AS TIME) AS swapped_date
FROM _converted
WHERE regexp_matches(date_text, '^ *\d\d?[-/]') AND day(parsed_date) <> month(parsed_date)
  AND swapped_date <= received_at AND (parsed_date > received_at OR parsed_date < swapped_date)
