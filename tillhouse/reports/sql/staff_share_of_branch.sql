SELECT *, round(1000000 * revenue / nullif(100 * sum(revenue) OVER (PARTITION BY store_id, year), 0))::BIGINT * 0.01
          AS share_pct
FROM (SELECT staff_id, year, full_name, staff.store_id, count(*) AS rental_count,
             count(DISTINCT customer_id) AS customer_count, sum(amount) AS revenue
      FROM sale JOIN staff USING (staff_id) WHERE year >= (SELECT max(year) - 2 FROM sale) GROUP BY ALL)
