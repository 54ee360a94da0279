SELECT store_id, manager_staff_id, address_id, address, district, city, country, extracted_at
FROM store LEFT JOIN place USING (address_id)
