SELECT 'customer' AS entity, customer_id AS entity_id, 'new' AS finding
FROM raw_customer GROUP BY customer_id HAVING min(extracted_at) >= DATE '2006-01-01'
UNION ALL
SELECT 'film', film_id, if(deleted_at IS NULL, 'new', 'retained') FROM film
WHERE deleted_at IS NOT NULL OR film_id NOT IN (SELECT film_id FROM raw_film WHERE extracted_at < DATE '2006-01-01')
UNION ALL
SELECT 'rental', rental_id,
       CASE WHEN return_date IS NULL THEN 'unreturned'
            WHEN return_date::DATE - rental_date::DATE > rental_duration THEN 'late' ELSE 'on_time' END
FROM rental LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)
WHERE rental_id NOT IN (SELECT rental_id FROM raw_rental WHERE extracted_at < DATE '2006-01-01')
