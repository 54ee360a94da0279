SELECT country, city, count(DISTINCT customer_id) AS customer_count, count(*) AS rental_count, sum(amount) AS revenue,
       round(100 * sum(amount) / count(*))::BIGINT * 0.01 AS avg_amount,
       rank() OVER (ORDER BY count(DISTINCT customer_id) DESC)::INT AS region_rank
FROM sale JOIN customer_place USING (customer_id) GROUP BY country, city
