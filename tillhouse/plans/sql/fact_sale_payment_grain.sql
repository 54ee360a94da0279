SELECT p.payment_id, rental_id, s.customer_id, s.staff_id, film_id, store_id, date_key AS rental_date_key,
       strftime(p.payment_date, '%Y%m%d')::INT AS payment_date_key,
       coalesce(strftime(return_date, '%Y%m%d')::INT, -1) AS return_date_key, p.amount,
       coalesce(late_days, 0) AS late_days, if(late_days > 0, 1, 0) AS is_late
FROM payment p JOIN sale s USING (rental_id)
WHERE year(p.payment_date) BETWEEN 2000 AND 2030 AND year(rental_date) BETWEEN 2000 AND 2030
  AND (return_date IS NULL OR year(return_date) BETWEEN 2000 AND 2030)
