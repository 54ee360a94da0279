SELECT category, sum(amount) AS revenue, count(DISTINCT rental_id) AS rental_count
FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id) JOIN film_category USING (film_id)
WHERE payment_date::DATE = DATE '2005-07-31' GROUP BY ALL
