WITH stocked AS (
    SELECT *, (SELECT count(*) FROM inventory i WHERE i.film_id = f.film_id AND i.last_update < f.run_date)
              AS inventory_count
    FROM seen_film f
),
compared AS (
    SELECT *, (rental_rate, rental_duration, replacement_cost, coalesce(rating, ''), coalesce(category_name, ''),
               inventory_count) AS tracked,
           tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY film_id ORDER BY run_date) AS opens
    FROM stocked
),
version AS (
    SELECT *, lead(run_date) OVER (PARTITION BY film_id ORDER BY run_date) AS expiry_date FROM compared WHERE opens
)
SELECT 1000 + row_number() OVER (ORDER BY v.run_date, v.film_id) AS product_key, v.film_id, newest.title,
       newest.description, coalesce(newest.language, 'Unknown') AS language_name, newest.length, v.rental_rate,
       v.rental_duration, v.replacement_cost, v.rating, v.category_name, v.inventory_count,
       v.run_date AS effective_date, v.expiry_date, (v.expiry_date IS NULL)::INT AS is_current
FROM version v JOIN seen_film newest
     ON newest.film_id = v.film_id AND year(newest.run_date) = coalesce(year(v.expiry_date) - 1, 2007)
