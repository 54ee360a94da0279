SELECT film_id, row_number() OVER (ORDER BY sum(amount) DESC, film_id)::INT AS position, title, rental_rate,
       count(DISTINCT rental_id) AS rental_count, sum(amount) AS revenue,
       round(100 * sum(amount) / count(DISTINCT rental_id))::BIGINT * 0.01 AS revenue_per_rental
FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id) JOIN film USING (film_id)
GROUP BY film_id, title, rental_rate QUALIFY position <= 10
