SELECT category_name, row_number() OVER (ORDER BY sum(amount) DESC, category_name NULLS FIRST)::INT AS position,
       sum(amount) AS revenue, count(*) AS rental_count,
       round(100 * sum(amount) / count(*))::BIGINT * 0.01 AS revenue_per_rental,
       round(1000000 * sum(amount) / nullif(100 * sum(sum(amount)) OVER (), 0))::BIGINT * 0.01 AS share_pct
FROM sale WHERE year IN (2005, 2006) GROUP BY category_name QUALIFY position <= 5
