SELECT date_key, staff_id, store_id, count(*) AS total_rentals, sum(amount) AS total_amount,
       count(DISTINCT customer_id) AS total_customers, round(100 * sum(amount) / count(*))::BIGINT * 0.01 AS arpo
FROM sale GROUP BY ALL
