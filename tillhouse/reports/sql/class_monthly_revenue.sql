SELECT *, round(100 * revenue / rental_count)::BIGINT * 0.01 AS avg_amount,
       round(1000000 * revenue / nullif(100 * sum(revenue) OVER (PARTITION BY year, month), 0))::BIGINT * 0.01
           AS share_pct,
       sum(revenue) OVER (PARTITION BY customer_class, year, quarter) AS quarter_revenue
FROM (SELECT customer_class, year, month, quarter(day)::INT AS quarter, count(DISTINCT customer_id) AS customer_count,
             count(*) AS rental_count, sum(amount) AS revenue
      FROM sale JOIN percentile_class USING (customer_id) GROUP BY ALL)
