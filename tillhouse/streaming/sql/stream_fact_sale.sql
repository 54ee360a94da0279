SELECT rental_id, customer_id, staff_id, film_id, store_id, strftime(rental_date, '%Y%m%d')::INT AS rental_date_key,
       coalesce(strftime(return_date, '%Y%m%d')::INT, -1) AS return_date_key,
       coalesce(strftime(payment_date, '%Y%m%d')::INT, -1) AS payment_date_key, amount,
       CASE WHEN return_date IS NOT NULL AND rental_duration IS NOT NULL
            THEN greatest(return_date::DATE - rental_date::DATE - rental_duration, 0) END::INT AS late_days
FROM paid_rental LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)
