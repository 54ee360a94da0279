WITH tracked AS (
    SELECT 'dim_customer' AS model, run_date, customer_id AS id,
           [address_id::TEXT, active::TEXT, store_id::TEXT, coalesce(city, ''), coalesce(country, '')] AS state
    FROM seen_customer
    UNION ALL
    SELECT 'dim_staff', run_date, staff_id,
           [store_id::TEXT, coalesce(address, ''), coalesce(district, ''), coalesce(city, ''), coalesce(country, '')]
    FROM seen_staff
    UNION ALL
    SELECT 'dim_store', run_date, store_id,
           [coalesce(address, ''), coalesce(district, ''), coalesce(city, ''), coalesce(country, '')]
    FROM seen_store
    UNION ALL
    SELECT 'dim_product', run_date, film_id,
           [rental_rate::TEXT, rental_duration::TEXT, replacement_cost::TEXT, coalesce(rating, ''),
            coalesce(category_name, '')]
    FROM seen_film
),
-- One row per stored row, with the time after which a load holds it.
added AS (
    SELECT model, (run_date - 1)::TIMESTAMP AS since FROM tracked
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY model, id ORDER BY run_date)
    UNION ALL
    SELECT 'fact_sale', run_date - 1
    FROM (SELECT rental_id, min(run_date) AS run_date FROM seen_rental GROUP BY 1)
    LEFT JOIN seen_payment USING (run_date, rental_id)
    UNION ALL SELECT 'dim_date', DATE '2000-01-01' FROM range(DATE '2007-01-01' - DATE '2005-01-01' + 1)
    UNION ALL SELECT 'stg_customer', min(extracted_at) FROM raw_customer GROUP BY customer_id
    UNION ALL SELECT 'stg_staff', min(extracted_at) FROM raw_staff GROUP BY staff_id
    UNION ALL SELECT 'stg_store', min(extracted_at) FROM raw_store GROUP BY store_id
    UNION ALL SELECT 'stg_film', min(extracted_at) FROM raw_film GROUP BY film_id
    UNION ALL SELECT 'stg_rental', extracted_at FROM raw_rental
    UNION ALL SELECT 'stg_payment', extracted_at FROM raw_payment
)
SELECT run_date, model, (SELECT count(*) FROM added a WHERE a.model = m.model AND a.since < m.run_date) AS row_count
FROM (SELECT run_date,
             unnest(['stg_customer', 'stg_staff', 'stg_store', 'stg_film', 'stg_rental', 'stg_payment', 'dim_date',
                     'dim_customer', 'dim_staff', 'dim_store', 'dim_product', 'fact_sale']) AS model
      FROM run) m
