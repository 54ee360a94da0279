SELECT date_key, store_id, year, month AS month_of_year, count(*) AS total_rentals, sum(amount) AS total_amount,
       count(*) FILTER (late_days > 0) AS total_late_count,
       round(10000 * total_late_count / count(*))::BIGINT * 0.01 AS late_rate,
       sum(sum(amount)) OVER (PARTITION BY store_id, year ORDER BY date_key) AS cumulative_amount
FROM sale GROUP BY date_key, store_id, year, month
