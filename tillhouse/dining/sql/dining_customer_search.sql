SELECT customer_id, full_name, phone, email, count(order_id) AS order_count,
       sum(net) FILTER (invoice_status = 'paid') AS total_spent
FROM customer LEFT JOIN place USING (address_id) LEFT JOIN dining_order USING (customer_id)
WHERE full_name ILIKE '%vel%' OR phone ILIKE '%vel%' OR email ILIKE '%vel%' GROUP BY ALL
