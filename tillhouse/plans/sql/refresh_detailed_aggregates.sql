SELECT unnest(['by_customer', 'by_product', 'by_store', 'by_staff', 'by_date', 'by_category', 'by_region'])
           AS table_name,
       unnest([count(DISTINCT (day, store_id, customer_id)), count(DISTINCT (day, store_id, film_id)),
               count(DISTINCT (day, store_id)), count(DISTINCT (day, store_id, staff_id)),
               count(DISTINCT (day, store_id)), count(DISTINCT (day, store_id, category_name)),
               count(DISTINCT (day, city, country))]) AS row_count,
       coalesce(sum(amount), 0) AS total_amount
FROM sale JOIN customer_place USING (customer_id)
