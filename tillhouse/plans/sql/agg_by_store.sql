SELECT date_key, store_id, count(*) AS total_rentals, sum(amount) AS total_amount,
       count(*) FILTER (late_days > 0) AS total_late_count, count(*) FILTER (return_date IS NULL) AS unreturned_count,
       coalesce(sum(replacement_cost) FILTER (return_date IS NULL), 0) AS total_replacement_cost,
       round(100 * sum(amount) / count(DISTINCT customer_id))::BIGINT * 0.01 AS arpu
FROM sale GROUP BY ALL
