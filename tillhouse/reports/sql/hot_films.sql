SELECT film_id, row_number() OVER (ORDER BY count(*) DESC, film_id)::INT AS position, title, rating,
       count(*) AS rental_count
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
WHERE rental_date >= (SELECT max(rental_date) FROM rental) - INTERVAL 720 HOUR
GROUP BY film_id, title, rating QUALIFY position <= 10
