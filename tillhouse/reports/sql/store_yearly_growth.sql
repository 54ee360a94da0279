SELECT store_id, year, city, country, revenue, rental_count, revenue - coalesce(earlier, 0) AS change,
       round(1000000 * (revenue - earlier) / nullif(100 * earlier, 0))::BIGINT * 0.01 AS change_pct
FROM (SELECT store_id, year, sum(amount) AS revenue, count(*) AS rental_count,
             lag(sum(amount)) OVER (PARTITION BY store_id ORDER BY year) AS earlier
      FROM sale GROUP BY 1, 2)
JOIN store USING (store_id) LEFT JOIN place USING (address_id)
