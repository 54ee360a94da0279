WITH tracked AS (
    SELECT 'dim_store' AS table_name, run_date, store_id AS id, [coalesce(address, ''), coalesce(city, '')] AS state
    FROM seen_store
    UNION ALL SELECT 'dim_staff', run_date, staff_id, [store_id::TEXT, active::TEXT] FROM seen_staff
    UNION ALL SELECT 'dim_customer', run_date, customer_id, [coalesce(city, ''), coalesce(country, '')]
    FROM seen_customer
    UNION ALL SELECT 'dim_product', run_date, film_id,
                     [rental_rate::TEXT, rental_duration::TEXT, replacement_cost::TEXT, coalesce(rating, ''),
                      coalesce(category_name, '')]
    FROM seen_film
),
version AS (
    SELECT * FROM tracked QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY table_name, id ORDER BY run_date)
)
SELECT table_name, count(DISTINCT id) AS members, count(id) AS total_rows, count(DISTINCT id) AS current_rows,
       count(id) - count(DISTINCT id) AS closed_rows, 0::BIGINT AS broken_members
FROM (SELECT unnest(['dim_store', 'dim_staff', 'dim_customer', 'dim_product']) AS table_name)
LEFT JOIN version USING (table_name) GROUP BY table_name
