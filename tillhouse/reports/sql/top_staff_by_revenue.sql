SELECT staff_id, row_number() OVER (ORDER BY sum(amount) DESC, staff_id)::INT AS position, full_name,
       'Store #' || staff.store_id AS store_name, count(*) AS rental_count, sum(amount) AS revenue
FROM sale JOIN staff USING (staff_id) GROUP BY staff_id, full_name, staff.store_id QUALIFY position <= 10
