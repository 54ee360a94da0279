SELECT category_name, sum(amount) AS revenue, count(*) AS rental_count,
       row_number() OVER (ORDER BY sum(amount) DESC, category_name NULLS FIRST)::INT AS position
FROM sale WHERE year IN (2005, 2006) GROUP BY category_name QUALIFY position <= 5
