SELECT kind, person_id, full_name, address, postal_code, phone, city, country, notes, store_id
FROM (SELECT 'customer' AS kind, customer_id AS person_id, full_name, address_id, store_id,
             CASE WHEN active THEN 'active' ELSE '' END AS notes
      FROM customer
      UNION ALL SELECT 'staff', staff_id, full_name, address_id, store_id, NULL FROM staff)
JOIN place USING (address_id)
WHERE city IS NOT NULL AND country IS NOT NULL
