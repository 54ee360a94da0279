SELECT period, count(*) AS rental_count, sum(amount) AS revenue,
       count(*) FILTER (return_date IS NULL) AS unreturned_count, count(*) FILTER (late_days > 0) AS late_count,
       avg(days_held) AS avg_days_held
FROM (SELECT strftime(day, '%Y-%m') AS period, * FROM sale WHERE year IN (2005, 2006)
      UNION ALL SELECT 'all', * FROM sale)
GROUP BY period
