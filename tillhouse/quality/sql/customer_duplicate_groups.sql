WITH RECURSIVE mark AS (
    SELECT customer_id, [lower(trim(email, ' '))] AS shared FROM customer WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT customer_id, [address_id::TEXT, lower(trim(first_name, ' ')), lower(trim(last_name, ' '))] FROM customer
),
reach(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM customer
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN mark a ON a.customer_id = reach.other_id JOIN mark b ON b.shared = a.shared
)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
