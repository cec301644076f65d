SELECT DATE '2023-02-01' + CAST(n AS INTEGER) AS day FROM range(365) AS numbers(n)
