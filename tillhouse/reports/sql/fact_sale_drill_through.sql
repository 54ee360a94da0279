WITH fact AS (
    SELECT rental_id, customer_id, staff_id, film_id, store_id, date_key AS rental_date_key,
           coalesce(strftime(return_date, '%Y%m%d')::INT, -1) AS return_date_key, amount,
           row_number() OVER (ORDER BY rental_date, rental_id) IN (1, count(*) OVER ()) AS is_first_or_last
    FROM sale
),
entry AS (
    SELECT unnest(['customer_id', 'staff_id', 'film_id', 'store_id', 'rental_date_key', 'return_date_key'])
           AS lookup_column,
           unnest([customer_id, staff_id, film_id, store_id, rental_date_key, return_date_key]) AS lookup_value, *
    FROM fact
),
asked AS (
    SELECT lookup_column, lookup_value FROM entry GROUP BY lookup_column, lookup_value
    QUALIFY bool_or(is_first_or_last)
            OR row_number() OVER (PARTITION BY lookup_column ORDER BY count(*) DESC, lookup_value) = 1
)
SELECT * EXCLUDE (is_first_or_last) FROM entry SEMI JOIN asked USING (lookup_column, lookup_value)
