WITH taken AS (
    SELECT * FROM (SELECT DISTINCT ON (run_date, rental_id) * FROM run JOIN raw_rental ON last_update <= run_date
                   ORDER BY extracted_at DESC, raw_id DESC)
    WHERE last_update > if(year(run_date) = 2005, DATE '2000-01-01', run_date - INTERVAL 1 YEAR)
),
paid AS (
    SELECT run_date, rental_id, sum(amount) AS amount
    FROM (SELECT DISTINCT ON (run_date, payment_id) *
          FROM run JOIN raw_payment ON coalesce(last_update, extracted_at) <= run_date
          ORDER BY extracted_at DESC, raw_id DESC)
    GROUP BY ALL
)
SELECT DISTINCT ON (rental_id) rental_id, t.customer_id, t.staff_id, i.film_id, i.store_id,
       coalesce(strftime(return_date, '%Y%m%d')::INT, -1) AS return_date_key, coalesce(amount, 0) AS amount,
       run_date AS loaded_on
FROM taken t JOIN inventory i USING (inventory_id) LEFT JOIN paid USING (run_date, rental_id)
WHERE EXISTS (FROM raw_customer c
              WHERE c.customer_id = t.customer_id AND coalesce(c.last_update, c.extracted_at) <= t.run_date)
  AND EXISTS (FROM raw_staff s WHERE s.staff_id = t.staff_id AND s.last_update <= t.run_date)
  AND EXISTS (FROM raw_film f WHERE f.film_id = i.film_id AND f.last_update <= t.run_date)
  AND EXISTS (FROM raw_store s WHERE s.store_id = i.store_id AND s.last_update <= t.run_date)
ORDER BY run_date DESC
