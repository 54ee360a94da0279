SELECT store_id, payment_date::DATE AS day, sum(amount) AS revenue, count(*) AS payment_count
FROM payment JOIN staff USING (staff_id) JOIN store USING (store_id)
WHERE payment_date::DATE = DATE '2005-07-31' GROUP BY ALL
