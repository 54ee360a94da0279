SELECT rental_id, customer_id, film_id, store_id, rental_date::DATE + rental_duration + 1 AS overdue_on,
       if(return_date IS NULL, 'overdue', 'returned_late') AS status,
       (ended::DATE - rental_date::DATE - rental_duration)::INT AS days_overdue
FROM (SELECT *, coalesce(return_date, (SELECT max(last_update) FROM raw_rental)) AS ended FROM rental)
     JOIN inventory USING (inventory_id) JOIN film USING (film_id)
WHERE ended >= overdue_on
