SELECT store_id, year, 'Store #' || store_id AS store_name, sum(amount) AS revenue, count(*) AS rental_count
FROM sale GROUP BY ALL
