SELECT rental_id, customer_id, c.full_name, c.email, title, rental_date,
       (DATE '2006-09-01' - rental_date::DATE)::INT AS days_held, s.store_id
FROM rental JOIN customer c USING (customer_id) JOIN staff s USING (staff_id)
     JOIN inventory USING (inventory_id) JOIN film USING (film_id)
WHERE return_date IS NULL
