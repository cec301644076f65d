-- uses: _date_readings
-- The free-form reading of every text that fits no layout.
WITH plain AS (
    SELECT text, regexp_replace(
        trim(regexp_replace(lower(text), '[ ,]+', ' ', 'g'), ' '),
        '^((mon|tues|wednes|thurs|fri|satur|sun)day|mon|tue|wed|thu|fri|sat|sun) ', ''
    ) AS bare
    FROM _date_readings
    WHERE parsed_date IS NULL
),
pieces AS (
    SELECT text, unnest(regexp_extract(
        bare,
        '^(\w+[-/. ]\w+[-/. ]\d+)'
            || '(?:[ t](\d\d?):(\d\d?)(?::(\d\d?)(?:\.(\d{1,6}))?)?'
            || '(?: ?([ap]m))?(?: ?(?:z|utc|gmt|[+-]\d\d:?\d\d))?)?$',
        ['written', 'hh', 'mi', 'ss', 'fraction', 'half']
    ))
    FROM plain
),
numbers AS (
    SELECT *, coalesce(try_cast(hh AS BIGINT), 0) AS hours, coalesce(try_cast(mi AS BIGINT), 0) AS minutes,
           coalesce(try_cast(ss AS BIGINT), 0) AS seconds,
           CASE WHEN regexp_full_match(written, '\d{4}.\d\d?.\d\d?')
                    THEN try_strptime(written, ['%Y-%m-%d', '%Y/%m/%d', '%Y.%m.%d'])
                WHEN regexp_full_match(written, '\d\d?.\d\d?.\d{4}')
                    THEN try_strptime(written, ['%m-%d-%Y', '%m/%d/%Y', '%m.%d.%Y', '%d-%m-%Y', '%d/%m/%Y', '%d.%m.%Y'])
                WHEN regexp_matches(written, '\D\d{4}$') THEN try_strptime(
                    regexp_replace(written, '(\d)(st|nd|rd|th)', '\1'),
                    ['%d %B %Y', '%d %b %Y', '%d-%B-%Y', '%d-%b-%Y', '%B %d %Y', '%b %d %Y', '%B-%d-%Y', '%b-%d-%Y']
                )
           END AS day
    FROM pieces
)
SELECT text,
       day + to_hours(CASE half WHEN 'am' THEN hours % 12 WHEN 'pm' THEN hours % 12 + 12 ELSE hours END)
           + to_microseconds((minutes * 60 + seconds) * 1000000 + CAST(rpad(fraction, 6, '0') AS BIGINT))
           AS guessed_date
FROM numbers
WHERE minutes < 60 AND seconds < 60 AND CASE half WHEN '' THEN hours < 24 ELSE hours BETWEEN 1 AND 12 END
