SELECT store_id, payment_date::DATE AS day, count(*) AS payment_count, sum(amount) AS revenue
FROM payment JOIN staff USING (staff_id) JOIN store USING (store_id) GROUP BY ALL
