SELECT film_id, store_id, count(*) AS copies, count(*) FILTER (NOT is_out) AS in_stock,
       count(*) FILTER (is_out) AS not_in_stock
FROM (SELECT *, inventory_id IN (SELECT inventory_id FROM rental WHERE return_date IS NULL) AS is_out FROM inventory)
GROUP BY ALL
