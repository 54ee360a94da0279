WITH compared AS (
    SELECT *, (store_id, active) AS tracked,
           tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY staff_id ORDER BY run_date) AS opens
    FROM seen_staff
),
version AS (
    SELECT *, lead(run_date) OVER (PARTITION BY staff_id ORDER BY run_date) AS expiry_date FROM compared WHERE opens
)
SELECT 1000 + row_number() OVER (ORDER BY v.run_date, v.staff_id) AS staff_key, v.staff_id,
       v.first_name || ' ' || v.last_name AS full_name, newest.email, v.username, v.active, v.store_id,
       'Store #' || v.store_id AS store_name, v.city, v.country,
       v.run_date AS effective_date, v.expiry_date, (v.expiry_date IS NULL)::INT AS is_current
FROM version v JOIN seen_staff newest
     ON newest.staff_id = v.staff_id AND year(newest.run_date) = coalesce(year(v.expiry_date) - 1, 2007)
