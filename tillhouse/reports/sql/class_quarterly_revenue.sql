SELECT year, quarter(day)::INT AS quarter, customer_class, sum(amount) AS revenue, count(*) AS rental_count
FROM sale JOIN decile_class USING (customer_id) GROUP BY ALL
