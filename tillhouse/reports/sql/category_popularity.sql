SELECT year, category_name, count(DISTINCT customer_id) AS customer_count, count(*) AS rental_count,
       sum(amount) AS revenue,
       rank() OVER (PARTITION BY year ORDER BY count(DISTINCT customer_id) DESC)::INT AS year_rank
FROM sale GROUP BY year, category_name QUALIFY year_rank <= 10
