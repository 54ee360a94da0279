WITH loan AS (
    SELECT DISTINCT ON (inventory_id) inventory_id, customer_id AS held_by, rental_date AS held_since
    FROM rental WHERE return_date IS NULL ORDER BY rental_date DESC, rental_id DESC
),
entry AS (
    SELECT customer_id, rental_date AS moment,
           rental_rate + coalesce(greatest(return_date::DATE - rental_date::DATE - rental_duration, 0), 0) AS amount
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    UNION ALL SELECT customer_id, payment_date, -amount FROM payment
)
SELECT inventory_id, film_id, store_id, held_by IS NULL AS in_stock,
       count(*) OVER (PARTITION BY film_id, store_id, held_by IS NULL) AS listed_count, held_by, held_since,
       CASE WHEN held_by IS NOT NULL
            THEN coalesce((SELECT sum(amount) FROM entry WHERE customer_id = held_by AND moment <= held_since), 0)
       END AS holder_balance
FROM inventory LEFT JOIN loan USING (inventory_id)
