SELECT store_id, film_id, title, category_name
FROM (SELECT store_id, film_id FROM inventory EXCEPT SELECT store_id, film_id FROM sale WHERE year = 2005 AND month = 6)
JOIN film USING (film_id) JOIN store USING (store_id)
