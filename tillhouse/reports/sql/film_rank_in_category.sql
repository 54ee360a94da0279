SELECT year, month, film_id, title, s.category_name, count(*) AS rental_count,
       rank() OVER (PARTITION BY year, s.category_name ORDER BY count(*) DESC)::INT AS category_rank
FROM sale s JOIN film USING (film_id) GROUP BY 1, 2, 3, 4, 5
