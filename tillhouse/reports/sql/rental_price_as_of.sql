WITH version AS (
    SELECT *, (rental_rate, rental_duration, replacement_cost) AS terms
    FROM (SELECT DISTINCT ON (film_id, last_update) * FROM raw_film ORDER BY extracted_at DESC, raw_id DESC)
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY film_id ORDER BY last_update)
)
SELECT r.rental_id, r.film_id, v.last_update AS valid_from, v.rental_rate, v.rental_duration, v.replacement_cost,
       (SELECT arg_max(rental_rate, last_update) FROM version c WHERE c.film_id = r.film_id) AS current_rate
FROM (SELECT rental_id, rental_date, film_id FROM rental LEFT JOIN inventory USING (inventory_id)) r
ASOF LEFT JOIN version v ON v.film_id = r.film_id AND r.rental_date >= v.last_update
