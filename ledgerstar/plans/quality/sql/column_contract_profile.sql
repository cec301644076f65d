-- uses: dim_customer_load
WITH declared AS (
    SELECT TableName, unnest(names) AS ColumnName, CAST(generate_subscripts(names, 1) AS INTEGER) AS Position,
           unnest(limits) AS MaxLength
    FROM (
        VALUES ('DimBranch', ['BranchID', 'BranchName', 'BranchLocation'], [NULL, 100, 200]),
               ('DimAccount', ['AccountID', 'CustomerID', 'AccountType', 'Balance', 'DateOpened', 'Status'],
                [NULL, NULL, 50, NULL, NULL, 20]),
               ('DimCustomer',
                ['CustomerID', 'CustomerName', 'Address', 'CityName', 'StateName', 'Age', 'Gender', 'Email'],
                [NULL, 100, 200, 50, 50, NULL, 10, 100]),
               ('FactTransaction',
                ['TransactionID', 'AccountID', 'TransactionDate', 'Amount', 'TransactionType', 'BranchID'],
                [NULL, NULL, NULL, NULL, 50, NULL])
    ) AS tables(TableName, names, limits)
),
texts AS (
    SELECT 'DimBranch' AS TableName, list_value(*COLUMNS(*)) AS texts
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM src_branch)
    UNION ALL SELECT 'DimAccount', list_value(*COLUMNS(*)) FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM src_account)
    UNION ALL SELECT 'DimCustomer', list_value(*COLUMNS(*))
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM dim_customer_load)
    UNION ALL SELECT 'FactTransaction', list_value(*COLUMNS(*))
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM posted_transaction)
)
SELECT TableName, ColumnName, Position, Position > 1 AS Nullable, MaxLength,
       count(texts) FILTER (texts[Position] IS NULL) AS NullRows,
       CASE WHEN MaxLength IS NOT NULL THEN CAST(max(length(texts[Position])) AS INTEGER) END AS LongestValue,
       CASE WHEN MaxLength IS NOT NULL THEN count(*) FILTER (length(texts[Position]) > MaxLength) END AS OverLimitRows
FROM declared LEFT JOIN texts USING (TableName)
GROUP BY TableName, ColumnName, Position, MaxLength
