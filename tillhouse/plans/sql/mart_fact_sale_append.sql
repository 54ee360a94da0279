SELECT r.rental_id, p.payment_id, r.customer_id, r.staff_id, i.store_id, f.film_id,
       strftime(r.rental_date, '%Y%m%d')::INT AS rental_date_key,
       strftime(r.return_date, '%Y%m%d')::INT AS return_date_key,
       strftime(p.payment_date, '%Y%m%d')::INT AS payment_date_key, coalesce(p.amount, 0) AS amount,
       CASE WHEN r.return_date IS NULL THEN NULL WHEN f.film_id IS NULL THEN 0
            ELSE greatest(r.return_date::DATE - r.rental_date::DATE - f.rental_duration, 0) END::INT AS late_days,
       (r.return_date IS NOT NULL)::INT AS is_returned, r.run_date AS loaded_on
FROM (SELECT DISTINCT ON (rental_id) * FROM seen_rental ORDER BY run_date) r
LEFT JOIN seen_payment p ON p.rental_id = r.rental_id AND p.run_date = r.run_date
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN seen_film f ON f.film_id = i.film_id AND f.run_date = r.run_date
