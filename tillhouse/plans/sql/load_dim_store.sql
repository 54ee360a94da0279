WITH compared AS (
    SELECT *, [coalesce(address, ''), coalesce(city, '')] AS tracked,
           tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY store_id ORDER BY run_date) AS opens
    FROM seen_store
),
version AS (
    SELECT *, lead(run_date) OVER (PARTITION BY store_id ORDER BY run_date) AS expiry_date FROM compared WHERE opens
)
SELECT 1000 + row_number() OVER (ORDER BY v.run_date, v.store_id) AS store_key, v.store_id, v.manager_staff_id,
       v.address, v.district, v.postal_code, newest.phone, v.city, v.country,
       v.run_date AS effective_date, v.expiry_date, (v.expiry_date IS NULL)::INT AS is_current
FROM version v JOIN seen_store newest
     ON newest.store_id = v.store_id AND year(newest.run_date) = coalesce(year(v.expiry_date) - 1, 2007)
