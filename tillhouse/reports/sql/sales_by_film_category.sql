SELECT category, sum(amount) AS total_sales
FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id) JOIN film_category USING (film_id)
GROUP BY ALL
