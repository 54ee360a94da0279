WITH workplace AS (
    SELECT * FROM address WHERE address_id IN (SELECT address_id FROM staff UNION SELECT address_id FROM store)
),
ids(subsystem, table_name, id) AS (
    SELECT 'sales', 'rental', rental_id FROM raw_rental
    UNION SELECT 'sales', 'payment', payment_id FROM raw_payment
    UNION SELECT 'crm', 'customer', customer_id FROM raw_customer
    UNION SELECT 'crm', 'address', address_id FROM address
    UNION SELECT 'crm', 'city', city_id FROM address
    UNION SELECT 'crm', 'country', country_id FROM address
    UNION SELECT 'inventory', 'film', film_id FROM raw_film
    UNION SELECT 'inventory', 'inventory', inventory_id FROM inventory
    UNION SELECT 'hrm', 'staff', staff_id FROM raw_staff
    UNION SELECT 'hrm', 'store', store_id FROM raw_store
    UNION SELECT 'hrm', 'address', address_id FROM workplace
    UNION SELECT 'hrm', 'city', city_id FROM workplace
    UNION SELECT 'hrm', 'country', country_id FROM workplace
    UNION SELECT 'sales', unnest(['rental', 'payment']), NULL
    UNION SELECT 'crm', unnest(['customer', 'address', 'city', 'country']), NULL
    UNION SELECT 'inventory', unnest(['film', 'inventory']), NULL
    UNION SELECT 'hrm', unnest(['staff', 'store', 'address', 'city', 'country']), NULL
)
SELECT subsystem, table_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id FROM ids GROUP BY ALL
