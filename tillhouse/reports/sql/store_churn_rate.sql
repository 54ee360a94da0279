SELECT store_id, count(*) AS customer_count, count(*) FILTER (away > 30) AS churned_count,
       round(10000 * churned_count / count(*))::BIGINT * 0.01 AS churn_pct
FROM (SELECT store_id, max(max(day)) OVER () - max(day) AS away FROM sale GROUP BY store_id, customer_id) GROUP BY 1
