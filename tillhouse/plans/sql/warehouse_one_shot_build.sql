WITH complete AS (SELECT * FROM place WHERE city IS NOT NULL AND country IS NOT NULL),
dim_customer AS (SELECT customer_id, city, country FROM customer JOIN complete USING (address_id)),
dim_staff AS (SELECT staff_id FROM staff JOIN complete USING (address_id)),
dim_store AS (
    SELECT store_id FROM store JOIN complete USING (address_id) WHERE manager_staff_id IN (SELECT staff_id FROM staff)
),
dim_product AS (SELECT film_id FROM film WHERE language IS NOT NULL)
SELECT 'dim_date' AS table_name, 2 * 365 + 1 AS row_count, NULL::DECIMAL(18, 2) AS total_amount
UNION ALL SELECT 'dim_store', count(*), NULL FROM dim_store
UNION ALL SELECT 'dim_staff', count(*), NULL FROM dim_staff
UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
UNION ALL
SELECT 'fact_film_coverage', 16 * count(DISTINCT (film_id, store_id)), NULL
FROM inventory JOIN dim_product USING (film_id) JOIN dim_store USING (store_id)
UNION ALL
SELECT unnest(['fact_sale', 'by_customer', 'by_product', 'by_store', 'by_date', 'by_staff',
               'by_category', 'by_region']),
       unnest([count(*), count(DISTINCT (day, store_id, customer_id)), count(DISTINCT (day, store_id, film_id)),
               count(DISTINCT (day, store_id)), count(DISTINCT (day, store_id)),
               count(DISTINCT (day, store_id, staff_id)), count(DISTINCT (day, store_id, category_name)),
               count(DISTINCT (day, city, country))]),
       coalesce(sum(amount), 0)
FROM sale JOIN dim_customer USING (customer_id) JOIN dim_staff USING (staff_id)
     JOIN dim_product USING (film_id) JOIN dim_store USING (store_id)
WHERE year(rental_date) IN (2005, 2006) AND year(payment_date) IN (2005, 2006)
