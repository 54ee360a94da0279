SELECT *, revenue - coalesce(previous_revenue, 0) AS change,
       round(1000000 * change / nullif(100 * previous_revenue, 0))::BIGINT * 0.01 AS growth_pct,
       ['down', 'flat', 'up'][sign(change)::INT + 2] AS trend
FROM (SELECT store_id, year, month, count(*) AS rental_count, sum(amount) AS revenue,
             lag(sum(amount)) OVER (PARTITION BY store_id ORDER BY year, month) AS previous_revenue
      FROM sale GROUP BY 1, 2, 3)
