-- uses: _customer_extracts
SELECT * EXCLUDE (is_prior),
       (length(CustomerName) > 100 OR length(Address) > 200 OR length(CityName) > 50 OR length(StateName) > 50
        OR length(Gender) > 10 OR length(Email) > 100) IS NOT TRUE AS Fits
FROM _customer_extracts
WHERE NOT is_prior
