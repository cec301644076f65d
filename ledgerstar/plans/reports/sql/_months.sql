SELECT CAST(DATE '2023-02-01' + to_months(CAST(n AS INTEGER)) AS DATE) AS month FROM range(12) AS numbers(n)
