WITH monthly AS (
    SELECT store_id, year, month, count(DISTINCT customer_id) AS customer_count, sum(amount) AS revenue
    FROM sale GROUP BY ALL
),
daily AS (
    SELECT store_id, year, month, day, round(100 * sum(amount) / count(DISTINCT customer_id)) AS cents
    FROM sale GROUP BY ALL
)
SELECT monthly.*, round(100 * revenue / customer_count)::BIGINT * 0.01 AS arpu,
       round(100 * (revenue * lag(customer_count) OVER months - lag(revenue) OVER months * customer_count)
             / (customer_count * lag(customer_count) OVER months))::BIGINT * 0.01 AS arpu_change,
       avg_daily_arpu
FROM monthly
JOIN (SELECT store_id, year, month, round(sum(cents) / count(*))::BIGINT * 0.01 AS avg_daily_arpu
      FROM daily GROUP BY ALL) USING (store_id, year, month)
WINDOW months AS (PARTITION BY store_id ORDER BY year, month)
