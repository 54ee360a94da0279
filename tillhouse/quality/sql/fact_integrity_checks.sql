WITH counted AS (
    SELECT count(*) FILTER (c.customer_id IS NULL) AS orphan_customer,
           count(*) FILTER (s.staff_id IS NULL) AS orphan_staff,
           count(*) FILTER (f.film_id IS NULL) AS orphan_film,
           count(*) FILTER (o.store_id IS NULL) AS orphan_store,
           count(*) FILTER (year(rental_date) NOT BETWEEN 2000 AND 2030) AS rental_date_outside,
           count(*) FILTER (year(return_date) NOT BETWEEN 2000 AND 2030) AS return_date_outside,
           count(*) FILTER (year(payment_date) NOT BETWEEN 2000 AND 2030) AS payment_date_outside,
           count(*) FILTER (amount < 0) AS negative_amount,
           count(*) FILTER (return_date IS NULL) AS unreturned
    FROM paid_rental r
    LEFT JOIN customer c ON c.customer_id = r.customer_id LEFT JOIN staff s ON s.staff_id = r.staff_id
    LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
    LEFT JOIN film f ON f.film_id = i.film_id LEFT JOIN store o ON o.store_id = i.store_id
)
SELECT *, CASE WHEN check_name = 'unreturned' THEN 'info' WHEN row_count = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counted UNPIVOT (row_count FOR check_name IN (COLUMNS(*)))
