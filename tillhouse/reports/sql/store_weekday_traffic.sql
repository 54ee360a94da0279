SELECT store_id, year(rental_date)::INT AS year, month(rental_date)::INT AS month,
       (dayofweek(rental_date) + 1)::INT AS day_of_week, dayname(rental_date) AS day_name, count(*) AS rental_count
FROM rental JOIN staff USING (staff_id) JOIN store USING (store_id) GROUP BY ALL
