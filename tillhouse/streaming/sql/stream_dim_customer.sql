WITH moment AS (
    SELECT DISTINCT ON (customer_id, extracted_at) *, [coalesce(city, ''), coalesce(country, '')] AS tracked
    FROM raw_customer LEFT JOIN place USING (address_id) ORDER BY raw_id DESC
),
version AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS expires_at
    FROM (SELECT * FROM moment
          QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY extracted_at))
)
SELECT DISTINCT ON (v.customer_id, v.extracted_at) v.customer_id, v.extracted_at AS effective_from, v.expires_at,
       (v.expires_at IS NULL)::INT AS is_current, v.city, v.country, m.email
FROM version v JOIN moment m ON m.customer_id = v.customer_id AND m.extracted_at < coalesce(v.expires_at, 'infinity')
ORDER BY m.extracted_at DESC
