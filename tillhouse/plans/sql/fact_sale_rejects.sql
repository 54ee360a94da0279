SELECT rental_id, customer_id, staff_id, r.inventory_id,
       concat_ws(',',
           CASE WHEN customer_id NOT IN (SELECT customer_id FROM customer) THEN 'customer' END,
           CASE WHEN staff_id NOT IN (SELECT staff_id FROM staff) THEN 'staff' END,
           CASE WHEN i.inventory_id IS NULL THEN 'copy' END,
           CASE WHEN i.inventory_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film) THEN 'film' END,
           CASE WHEN i.inventory_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store) THEN 'store' END
       ) AS reasons,
       amount
FROM paid_rental r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE rental_id NOT IN (SELECT rental_id FROM sale)
