WITH credit AS (
    SELECT film_id, generate_subscripts(actors, 1) AS billing, unnest(actors, recursive := true) FROM film
),
line AS (
    SELECT film_id, string_agg(first_name || ' ' || last_name, ', ' ORDER BY billing) AS as_stored,
           string_agg(upper(first_name[1]) || lower(first_name[2:]) || ' '
                      || upper(last_name[1]) || lower(last_name[2:]), ', ' ORDER BY billing) AS proper
    FROM credit WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY film_id
)
SELECT film_id, category, title, description, rental_rate AS price, length, rating, as_stored AS actors,
       proper AS actors_proper
FROM film JOIN film_category USING (film_id) JOIN line USING (film_id) WHERE deleted_at IS NULL
