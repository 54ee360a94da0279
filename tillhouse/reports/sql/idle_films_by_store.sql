SELECT store_id, film_id, title, category_name, rental_rate,
       (SELECT count(*) FROM inventory i WHERE i.film_id = offered.film_id) AS inventory_count, last_rented, idle_days
FROM (SELECT *, unnest((SELECT list(store_id) FROM store)) AS store_id FROM film) offered
LEFT JOIN (SELECT store_id, film_id, max(day) AS last_rented, (max(max(day)) OVER () - max(day))::INT AS idle_days
           FROM sale GROUP BY 1, 2) USING (store_id, film_id)
WHERE last_rented IS NULL OR idle_days > 30
