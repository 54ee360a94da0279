WITH entry AS (
    SELECT customer_id, rental_rate AS fee,
           greatest(return_date::DATE - rental_date::DATE - rental_duration, 0) * 1.00 AS late_fee, 0 AS paid
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    WHERE rental_date <= TIMESTAMP '2006-06-30 23:59:59'
    UNION ALL SELECT customer_id, 0, 0, amount FROM payment WHERE payment_date <= TIMESTAMP '2006-06-30 23:59:59'
    UNION ALL SELECT customer_id, 0, 0, 0 FROM customer
)
SELECT customer_id, sum(fee) AS rental_fees, sum(late_fee) AS late_fees, sum(paid) AS payments,
       sum(fee + late_fee - paid) AS balance
FROM entry JOIN customer USING (customer_id) GROUP BY ALL
