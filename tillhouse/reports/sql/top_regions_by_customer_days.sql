WITH placed AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY country, city) AS all_customers
    FROM sale JOIN customer_place USING (customer_id)
),
daily AS (
    SELECT country, city, day, all_customers, count(DISTINCT customer_id) AS customers, sum(amount) AS amount
    FROM placed GROUP BY ALL
)
SELECT country, city,
       row_number() OVER (ORDER BY sum(customers) DESC, country NULLS FIRST, city NULLS FIRST)::INT AS position,
       sum(customers)::BIGINT AS customer_days, sum(amount) AS revenue,
       round(sum(round(100 * amount / customers)) / count(*))::BIGINT * 0.01 AS avg_daily_arpu,
       round(100 * sum(amount) / max(all_customers))::BIGINT * 0.01 AS arpu
FROM daily GROUP BY country, city QUALIFY position <= 20
