SELECT s.staff_id, full_name, store_id, payment_date::DATE AS day, count(*) AS payment_count, sum(amount) AS revenue
FROM payment JOIN rental r USING (rental_id) JOIN staff s ON s.staff_id = r.staff_id
WHERE payment_date::DATE = DATE '2005-07-31' GROUP BY ALL
