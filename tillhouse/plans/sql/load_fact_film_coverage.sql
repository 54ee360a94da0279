SELECT DISTINCT strftime(month_start, '%Y%m%d')::INT AS date_key, film_id, store_id
FROM (SELECT *, unnest(generate_series(DATE '2005-05-01', DATE '2006-08-01', INTERVAL 1 MONTH)) AS month_start
      FROM inventory)
WHERE film_id IN (SELECT film_id FROM raw_film) AND store_id IN (SELECT store_id FROM raw_store)
