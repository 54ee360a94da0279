SELECT s.store_id, city || ',' || country AS store, m.full_name AS manager, sum(amount) AS total_sales
FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id) JOIN store s USING (store_id)
     JOIN place USING (address_id) JOIN staff m ON m.staff_id = s.manager_staff_id
WHERE city IS NOT NULL AND country IS NOT NULL GROUP BY ALL
