SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, min(run_date) AS merged_on
FROM seen_rental SEMI JOIN (FROM seen_rental WHERE run_date = '2007-01-01') USING (rental_id, raw_id)
GROUP BY ALL
