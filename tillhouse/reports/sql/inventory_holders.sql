SELECT i.inventory_id, film_id, store_id, count(rental_id) AS open_rentals, count(rental_id) = 0 AS in_stock,
       first(customer_id ORDER BY rental_date DESC, rental_id DESC) AS held_by
FROM inventory i LEFT JOIN rental r ON r.inventory_id = i.inventory_id AND r.return_date IS NULL GROUP BY ALL
