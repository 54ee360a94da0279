SELECT category_name, row_number() OVER (ORDER BY customer_days DESC, category_name NULLS FIRST)::INT AS position,
       customer_days, customer_count, rental_count
FROM (SELECT category_name, count(DISTINCT (day, store_id, customer_id)) AS customer_days,
             count(DISTINCT customer_id) AS customer_count, count(*) AS rental_count
      FROM sale WHERE year IN (2005, 2006) GROUP BY ALL)
QUALIFY position <= 10
