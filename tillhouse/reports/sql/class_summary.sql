SELECT customer_class, count(DISTINCT c.customer_id) AS member_count, count(DISTINCT s.customer_id) AS renter_count,
       count(rental_id) AS rental_count, coalesce(sum(amount), 0) AS revenue,
       sum(amount) / count(rental_id) AS avg_amount
FROM percentile_class c LEFT JOIN sale s ON s.customer_id = c.customer_id GROUP BY ALL
