WITH derived AS (
    SELECT run_date, rental_id, r.customer_id, r.staff_id, strftime(return_date, '%Y%m%d')::INT AS return_date_key,
           strftime(min(payment_date), '%Y%m%d')::INT AS payment_date_key, coalesce(sum(amount), 0) AS amount
    FROM seen_rental r LEFT JOIN seen_payment USING (run_date, rental_id) GROUP BY ALL
),
written AS (
    SELECT *, (customer_id, staff_id, return_date_key, payment_date_key, amount) AS state FROM derived
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY rental_id ORDER BY run_date)
)
SELECT rental_id, customer_id, staff_id, return_date_key, payment_date_key, amount,
       min(run_date) OVER loads AS first_loaded_on, run_date AS last_changed_on,
       (count(*) OVER loads - 1)::INT AS revisions
FROM written WINDOW loads AS (PARTITION BY rental_id) QUALIFY run_date = max(run_date) OVER loads
