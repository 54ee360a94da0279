WITH nightly AS (
    SELECT DISTINCT ON (customer_id, extracted_at::DATE) *, extracted_at::DATE + 1 AS effective_date
    FROM raw_customer ORDER BY extracted_at DESC, raw_id DESC
),
version AS (
    SELECT * FROM nightly
    QUALIFY (address_id, active, store_id) IS DISTINCT FROM
            lag((address_id, active, store_id)) OVER (PARTITION BY customer_id ORDER BY effective_date)
)
SELECT customer_id, first_name, last_name, email, address_id, active, store_id, district, city, country, effective_date,
       lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) AS expiry_date,
       (expiry_date IS NULL)::INT AS is_current
FROM version LEFT JOIN place USING (address_id)
