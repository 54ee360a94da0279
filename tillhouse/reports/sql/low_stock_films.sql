SELECT film_id, title, rating, count(*) AS copies, count(*) FILTER (is_out) AS rented_out,
       copies - rented_out AS remaining
FROM (SELECT *, inventory_id IN (SELECT inventory_id FROM rental WHERE return_date IS NULL) AS is_out FROM inventory)
JOIN film USING (film_id) GROUP BY 1, 2, 3 HAVING remaining <= 2
