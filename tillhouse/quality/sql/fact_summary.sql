SELECT count(*) AS row_count, coalesce(sum(amount), 0) AS revenue, avg(days_held) AS avg_days_held,
       count(*) FILTER (late_days > 0) AS late_count, count(*) FILTER (return_date IS NULL) AS unreturned_count
FROM sale
