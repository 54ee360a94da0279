SELECT customer_id, left(first_name, 50) AS first_name, left(last_name, 50) AS last_name, left(email, 100) AS email,
       active::INT AS active, store_id, address_id, address, district, city, country, extracted_at
FROM customer LEFT JOIN place USING (address_id)
