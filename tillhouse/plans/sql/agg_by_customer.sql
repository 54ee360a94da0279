SELECT date_key, customer_id, store_id, customer_class, count(*) AS total_rentals, sum(amount) AS total_amount,
       count(*) FILTER (late_days > 0) AS late_count, count(*) FILTER (return_date IS NULL) AS unreturned_count,
       coalesce(sum(late_days), 0)::BIGINT AS total_late_days
FROM sale JOIN decile_class USING (customer_id) GROUP BY ALL
