SELECT category_name, count(*) AS rental_count, count(*) FILTER (late_days > 0) AS late_count,
       round(10000 * late_count / count(*))::BIGINT * 0.01 AS late_pct, avg(late_days) AS avg_late_days
FROM sale WHERE return_date IS NOT NULL GROUP BY 1
