SELECT film_id, row_number() OVER (ORDER BY count(*) DESC, film_id)::INT AS position, title, s.category_name,
       count(*) AS rental_count, sum(amount) AS revenue
FROM sale s JOIN film USING (film_id) WHERE year IN (2005, 2006)
GROUP BY film_id, title, s.category_name QUALIFY position <= 10
