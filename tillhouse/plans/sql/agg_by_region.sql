SELECT date_key, city, country, count(DISTINCT customer_id) AS total_customers, count(*) AS total_rentals,
       sum(amount) AS total_amount, round(100 * sum(amount) / count(DISTINCT customer_id))::BIGINT * 0.01 AS arpu,
       round(10000 * count(DISTINCT customer_id) / max(registered))::BIGINT * 0.01 AS active_rate
FROM sale JOIN (SELECT *, count(*) OVER (PARTITION BY city, country) AS registered FROM customer_place)
     USING (customer_id)
GROUP BY ALL
