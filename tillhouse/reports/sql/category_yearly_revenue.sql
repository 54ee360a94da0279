SELECT year, category_name, sum(amount) AS revenue, count(*) AS rental_count FROM sale GROUP BY ALL
