WITH seen AS (
    SELECT 'dim_store' AS dimension, store_id AS member_id, run_date, [address, city] AS tracked FROM seen_store
    UNION ALL
    SELECT 'dim_staff', staff_id, run_date, [store_id::VARCHAR, active::VARCHAR] FROM seen_staff
    UNION ALL
    SELECT 'dim_customer', customer_id, run_date, [city, country] FROM seen_customer
    UNION ALL
    SELECT 'dim_product', film_id, run_date,
           [rental_rate::VARCHAR, rental_duration::VARCHAR, replacement_cost::VARCHAR, rating, category_name,
            (SELECT count(*) FROM inventory i WHERE i.film_id = f.film_id AND i.last_update < f.run_date)::VARCHAR]
    FROM seen_film f
),
opening AS (
    SELECT dimension, member_id,
           ['2007-01-01 02:00:00', '2007-01-01 14:00:00', '2007-01-01 14:00:30'][year(run_date) - 2004]::TIMESTAMP
           AS effective_from
    FROM (SELECT *, [coalesce(value, '') FOR value IN tracked] AS compared FROM seen)
    QUALIFY compared IS DISTINCT FROM lag(compared) OVER (PARTITION BY dimension, member_id ORDER BY run_date)
)
SELECT dimension, 1000 + row_number() OVER (PARTITION BY dimension ORDER BY effective_from, member_id) AS member_key,
       member_id, effective_from,
       lead(effective_from) OVER (PARTITION BY dimension, member_id ORDER BY effective_from) AS expires_at,
       (expires_at IS NULL)::INT AS is_current
FROM opening
