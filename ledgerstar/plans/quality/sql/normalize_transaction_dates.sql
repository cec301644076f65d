-- uses: _converted
SELECT feed, row_no, layout, transaction_date AS parsed_date FROM _converted WHERE feed <> 'excel'
