WITH credit AS (SELECT film_id, title, unnest(actors, recursive := true) FROM film WHERE deleted_at IS NULL),
section AS (
    SELECT actor_id, category, string_agg(title, ', ' ORDER BY title) AS titles
    FROM (SELECT DISTINCT actor_id, film_id, title FROM credit) JOIN film_category USING (film_id) GROUP BY ALL
)
SELECT actor_id, min(first_name) AS first_name, min(last_name) AS last_name,
       (SELECT string_agg(category || ': ' || titles, '; ' ORDER BY category) FROM section s
        WHERE s.actor_id = c.actor_id) AS film_info
FROM credit c WHERE actor_id IS NOT NULL GROUP BY actor_id
