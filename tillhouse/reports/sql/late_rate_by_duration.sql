SELECT CASE WHEN rental_duration > 5 THEN 'long' WHEN rental_duration > 3 THEN 'medium' ELSE 'short' END
           AS duration_group,
       count(*) AS rental_count, count(*) FILTER (late_days > 0) AS late_count,
       round(10000 * late_count / count(*))::BIGINT * 0.01 AS late_pct,
       round(10 * sum(late_days) / count(*))::BIGINT * 0.1 AS avg_late_days, max(late_days) AS max_late_days
FROM sale WHERE return_date IS NOT NULL GROUP BY 1
