SELECT row_number() OVER (ORDER BY date_key, rental_id) AS sale_key, rental_id, customer_id, staff_id, film_id,
       store_id, date_key AS rental_date_key, coalesce(strftime(return_date, '%Y%m%d')::INT, -1) AS return_date_key,
       coalesce(strftime(payment_date, '%Y%m%d')::INT, -1) AS payment_date_key, amount,
       rental_duration AS rental_duration_expected, days_held AS rental_duration_actual, late_days,
       if(late_days > 0, 1, 0) AS is_late, (return_date IS NOT NULL)::INT AS is_returned, replacement_cost
FROM sale
