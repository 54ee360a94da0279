SELECT 'dim_date' AS table_name, DATE '2031-01-01' - DATE '2000-01-01' + 1 AS row_count,
       NULL::DECIMAL(18, 2) AS total_amount
UNION ALL SELECT 'dim_store', count(*), NULL FROM store
UNION ALL SELECT 'dim_staff', count(*), NULL FROM staff
UNION ALL SELECT 'dim_customer', count(*), NULL FROM customer
UNION ALL SELECT 'dim_product', count(*), NULL FROM film
UNION ALL
SELECT unnest(['fact_sale', 'by_customer', 'by_product', 'by_store', 'by_staff', 'by_date']),
       unnest([count(*), count(DISTINCT (day, store_id, customer_id, staff_id)),
               count(DISTINCT (day, store_id, film_id)), count(DISTINCT (day, store_id)),
               count(DISTINCT (day, store_id, staff_id)), count(DISTINCT (day, store_id, customer_id))]),
       coalesce(sum(amount), 0)
FROM sale
