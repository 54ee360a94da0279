SELECT s.staff_id, year(payment_date)::INT AS year, month(payment_date)::INT AS month, full_name, store_id,
       count(DISTINCT rental_id) AS rental_count, sum(amount) AS revenue
FROM payment JOIN rental r USING (rental_id) JOIN staff s ON s.staff_id = r.staff_id JOIN store USING (store_id)
GROUP BY ALL
