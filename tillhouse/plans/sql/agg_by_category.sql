SELECT date_key, category_name, store_id, count(*) AS total_rentals, count(DISTINCT customer_id) AS unique_customers,
       sum(amount) AS total_amount, round(100 * sum(amount) / count(*))::BIGINT * 0.01 AS avg_amount_per_rental,
       round(100 * sum(amount) / count(DISTINCT customer_id))::BIGINT * 0.01 AS arpu
FROM sale GROUP BY ALL
