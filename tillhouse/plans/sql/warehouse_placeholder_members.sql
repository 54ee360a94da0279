WITH first_seen AS (
    SELECT kind, id, min(run_date) AS since
    FROM (SELECT 'customer' AS kind, customer_id AS id, run_date FROM seen_customer
          UNION ALL SELECT 'staff', staff_id, run_date FROM seen_staff
          UNION ALL SELECT 'film', film_id, run_date FROM seen_film
          UNION ALL SELECT 'store', store_id, run_date FROM seen_store)
    GROUP BY ALL
),
stored AS (
    SELECT run_date, rental_id, customer_id, staff_id, film_id, store_id
    FROM seen_rental LEFT JOIN inventory USING (inventory_id)
),
lacking AS (
    SELECT run_date, rental_id,
           coalesce(string_agg(kind, ',' ORDER BY place)
                    FILTER (id IS NOT NULL AND (since IS NULL OR since > run_date)), '') AS kinds
    FROM (SELECT *, unnest(['customer', 'staff', 'film', 'store']) AS kind, unnest([1, 2, 3, 4]) AS place,
                 unnest([customer_id, staff_id, film_id, store_id]) AS id
          FROM stored)
         LEFT JOIN first_seen USING (kind, id)
    GROUP BY run_date, rental_id
)
SELECT rental_id, customer_id, staff_id, film_id, store_id,
       coalesce((SELECT sum(amount) FROM seen_payment p WHERE p.rental_id = s.rental_id AND p.run_date = s.run_date), 0)
       AS amount,
       first_loaded_on, placeholders_at_first, placeholders_now
FROM stored s JOIN (SELECT rental_id, min(run_date) AS first_loaded_on, min_by(kinds, run_date) AS placeholders_at_first,
                           max_by(kinds, run_date) AS placeholders_now
                    FROM lacking GROUP BY rental_id) USING (rental_id)
WHERE run_date = '2007-01-01'
