SELECT date_key, film_id, store_id, count(*) AS total_rentals, sum(amount) AS total_amount,
       round(100 * sum(days_held) / count(days_held))::BIGINT * 0.01 AS avg_duration_actual,
       count(*) FILTER (late_days > 0) AS late_count
FROM sale GROUP BY ALL
