-- uses: csv_feed_ingest
-- Every distinct date text with the layout that reads it and the result.
WITH texts AS (
    SELECT text, regexp_replace(text, ' +', ' ', 'g') AS squeezed, trim(squeezed, ' ') AS bare
    FROM (
        SELECT transaction_date AS text FROM transaction_csv
        UNION SELECT transaction_date FROM transaction_db
        UNION SELECT transaction_date FROM transaction_manual
        UNION SELECT transaction_date FROM csv_feed_ingest
    )
),
pieces AS (
    SELECT text, bare, squeezed = bare AS unpadded,
           unnest(regexp_extract(
               bare,
               '^(\d{1,4})([-/])(\d\d?)([-/])(\d{1,4})(?:([ T])(\d\d?):(\d\d?)(?::(\d\d?)(?:\.(\d{1,6}))?)?)?$',
               ['a', 'sep', 'b', 'sep2', 'c', 'gap', 'hh', 'mi', 'ss', 'fraction']
           ))
    FROM texts
),
numbers AS (
    SELECT *, try_cast(a AS INTEGER) AS n1, try_cast(b AS INTEGER) AS n2, try_cast(c AS INTEGER) AS n3,
           coalesce(try_cast(hh AS BIGINT), 0) AS hours,
           coalesce(try_cast(mi AS BIGINT), 0) AS minutes,
           coalesce(try_cast(ss AS BIGINT), 0) AS seconds,
           CASE WHEN sep = sep2 AND hours < 24 AND minutes < 60 AND seconds < 60 THEN
               to_microseconds(
                   ((hours * 60 + minutes) * 60 + seconds) * 1000000 + CAST(rpad(fraction, 6, '0') AS BIGINT)
               )
           END AS clock,
           unpadded AND gap = ' ' AND ss <> '' AND fraction = '' AS plain_time
    FROM pieces
),
readings AS (
    SELECT *,
           CASE WHEN length(a) = 4 AND length(c) <= 2 AND n1 > 0 AND (gap <> 'T' OR (sep = '-' AND ss <> ''))
                THEN try(make_date(n1, n2, n3)) + clock END AS year_first,
           length(a) <= 2 AND length(c) = 4 AND n3 > 0 AND gap <> 'T' AS year_last,
           CASE WHEN year_last THEN try(make_date(n3, n2, n1)) + clock END AS day_first,
           CASE WHEN year_last THEN try(make_date(n3, n1, n2)) + clock END AS month_first,
           CASE WHEN regexp_full_match(bare, '\d{8}') THEN try_strptime(bare, '%Y%m%d')
                WHEN regexp_full_match(bare, '\d{4}') THEN try_strptime(bare, '%Y')
                WHEN regexp_full_match(bare, '\d\d? [A-Za-z]{3} \d{4}') THEN try_strptime(bare, '%d %b %Y')
           END AS unseparated
    FROM numbers
)
SELECT text,
       CASE WHEN plain_time AND sep = '-' AND length(a) = 2 AND day_first IS NOT NULL THEN 'dd-M-y H:m:s'
            WHEN plain_time AND sep = '-' AND year_first IS NOT NULL THEN 'y-M-d H:m:s'
            WHEN unpadded AND gap = '' AND sep = '-' AND year_first IS NOT NULL THEN 'y-M-d'
            WHEN plain_time AND sep = '/' AND day_first IS NOT NULL THEN 'd/M/y H:m:s'
            WHEN plain_time AND sep = '/' AND month_first IS NOT NULL THEN 'M/d/y H:m:s'
            WHEN coalesce(year_first, month_first, day_first) IS NOT NULL OR year(unseparated) > 0 THEN 'fallback'
            ELSE 'none'
       END AS layout,
       CASE WHEN layout IN ('dd-M-y H:m:s', 'd/M/y H:m:s') THEN day_first
            WHEN layout <> 'none' THEN coalesce(unseparated, year_first, month_first, day_first)
       END AS parsed_date
FROM readings
