SELECT (SELECT count(*) FROM rental) AS taken, (SELECT count(*) FROM rental) - count(*) AS unmatched,
       (SELECT coalesce(sum(amount), 0) FROM paid_rental ANTI JOIN sale USING (rental_id)) AS unmatched_amount,
       count(*) AS row_count, coalesce(sum(amount), 0) AS revenue, avg(days_held) AS avg_days_held,
       count(*) FILTER (late_days > 0) AS late_count, count(*) FILTER (return_date IS NULL) AS unreturned_count
FROM sale
