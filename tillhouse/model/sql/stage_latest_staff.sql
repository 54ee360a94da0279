SELECT staff_id, first_name, last_name, email, username, active::INT AS active, store_id, address_id, address,
       district, city, country, extracted_at
FROM staff LEFT JOIN place USING (address_id)
