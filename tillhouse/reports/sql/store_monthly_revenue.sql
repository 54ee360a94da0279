SELECT store_id, year, month, monthname(day) AS month_name, city, sum(amount) AS revenue, count(*) AS rental_count
FROM sale JOIN store USING (store_id) LEFT JOIN place USING (address_id) GROUP BY ALL
