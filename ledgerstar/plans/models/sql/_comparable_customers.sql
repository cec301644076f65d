SELECT customer_id, city_id, age,
       nullif(regexp_replace(trim(upper(replace(customer_name, 'ß', 'SS')), ' '), ' +', ' ', 'g'), '') AS name,
       nullif(regexp_replace(trim(upper(replace(address, 'ß', 'SS')), ' '), ' +', ' ', 'g'), '') AS address,
       nullif(regexp_replace(trim(upper(replace(email, 'ß', 'SS')), ' '), ' +', ' ', 'g'), '') AS email
FROM src_customer
