SELECT staff_id, full_name, store_id, count(DISTINCT customer_id) AS customer_count, count(*) AS rental_count,
       round(10 * count(*) / count(DISTINCT customer_id))::BIGINT * 0.1 AS rentals_per_customer
FROM rental JOIN staff USING (staff_id) GROUP BY ALL
