SELECT rental_id, customer_id, full_name, title, rental_date, return_date, rental_duration,
       (return_date::DATE - rental_date::DATE)::INT AS days_held, days_held - rental_duration AS late_days
FROM rental JOIN customer USING (customer_id) JOIN inventory USING (inventory_id) JOIN film USING (film_id)
WHERE rental_date::DATE BETWEEN DATE '2005-07-11' AND DATE '2005-07-17' AND late_days > 0
