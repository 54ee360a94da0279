-- Definitions that all statements may use. To round exactly, statements divide whole cents and scale back:
-- round(100 * amount / n)::BIGINT * 0.01.
WITH
rental AS (SELECT DISTINCT ON (rental_id) * FROM raw_rental ORDER BY extracted_at DESC, raw_id DESC),
payment AS (SELECT DISTINCT ON (payment_id) * FROM raw_payment ORDER BY extracted_at DESC, raw_id DESC),
store AS (SELECT DISTINCT ON (store_id) * FROM raw_store ORDER BY extracted_at DESC, raw_id DESC),
customer AS (
    SELECT DISTINCT ON (customer_id) *, first_name || ' ' || last_name AS full_name
    FROM raw_customer ORDER BY extracted_at DESC, raw_id DESC
),
staff AS (
    SELECT DISTINCT ON (staff_id) *, first_name || ' ' || last_name AS full_name
    FROM raw_staff ORDER BY extracted_at DESC, raw_id DESC
),
film AS (
    SELECT DISTINCT ON (film_id) *, categories[1] AS category_name
    FROM raw_film ORDER BY extracted_at DESC, raw_id DESC
),
film_category AS (
    SELECT DISTINCT film_id, category FROM (SELECT film_id, unnest(categories) AS category FROM film)
    WHERE category IS NOT NULL
),
paid_rental AS (
    SELECT r.*,
           coalesce((SELECT sum(amount) FROM payment p WHERE p.rental_id = r.rental_id), 0) AS amount,
           (SELECT min(payment_date) FROM payment p WHERE p.rental_id = r.rental_id) AS payment_date
    FROM rental r
),
sale AS (
    SELECT r.rental_id, r.customer_id, r.staff_id, i.film_id, i.store_id, f.category_name,
           r.rental_date, r.return_date, r.payment_date, r.amount, f.rental_duration, f.replacement_cost,
           r.rental_date::DATE AS day, strftime(r.rental_date, '%Y%m%d')::INT AS date_key,
           year(r.rental_date)::INT AS year, month(r.rental_date)::INT AS month,
           (r.return_date::DATE - r.rental_date::DATE)::INT AS days_held,
           CASE WHEN r.return_date IS NOT NULL THEN greatest(days_held - f.rental_duration, 0) END AS late_days
    FROM paid_rental r JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)
    WHERE r.customer_id IN (SELECT customer_id FROM customer)
      AND r.staff_id IN (SELECT staff_id FROM staff)
      AND i.store_id IN (SELECT store_id FROM store)
),
customer_place AS (SELECT customer_id, city, country FROM customer LEFT JOIN address USING (address_id)),
payer AS (
    SELECT customer_id, sum(amount) AS spend, ntile(10) OVER (ORDER BY sum(amount) DESC, customer_id)::INT AS decile
    FROM payment GROUP BY customer_id
),
decile_class AS (
    SELECT customer_id, coalesce(spend, 0) AS spend, decile,
           CASE WHEN decile = 1 THEN 'Gold' WHEN decile <= 4 THEN 'Silver' ELSE 'Bronze' END AS customer_class
    FROM customer LEFT JOIN payer USING (customer_id)
),
percentile AS (
    SELECT tenths,
           round(s[pos // 10 + 1] + (pos % 10) * 0.1 * coalesce(s[pos // 10 + 2] - s[pos // 10 + 1], 0), 2) AS spend
    FROM (SELECT s, tenths, tenths * (len(s) - 1) AS pos
          FROM (SELECT list(spend::DECIMAL(14, 2) ORDER BY spend) AS s, unnest([9, 7]) AS tenths FROM payer))
),
percentile_class AS (
    SELECT *, CASE WHEN spend >= gold_from THEN 'Gold' WHEN spend >= silver_from THEN 'Silver' ELSE 'Bronze' END
              AS customer_class
    FROM (SELECT customer_id, coalesce(spend, 0) AS spend,
                 (SELECT spend FROM percentile WHERE tenths = 9) AS gold_from,
                 (SELECT spend FROM percentile WHERE tenths = 7) AS silver_from
          FROM customer LEFT JOIN payer USING (customer_id))
),
-- The yearly loads, and the latest row of each id that each of them sees.
run AS (SELECT unnest([DATE '2005-01-01', DATE '2006-01-01', DATE '2007-01-01']) AS run_date),
seen_rental AS (
    SELECT DISTINCT ON (run_date, rental_id) *
    FROM run JOIN raw_rental ON extracted_at < run_date ORDER BY extracted_at DESC, raw_id DESC
),
seen_payment AS (
    SELECT DISTINCT ON (run_date, payment_id) *
    FROM run JOIN raw_payment ON extracted_at < run_date ORDER BY extracted_at DESC, raw_id DESC
),
seen_film AS (
    SELECT DISTINCT ON (run_date, film_id) *, categories[1] AS category_name
    FROM run JOIN raw_film ON extracted_at < run_date ORDER BY extracted_at DESC, raw_id DESC
),
place AS (SELECT * EXCLUDE (last_update) FROM address),
seen_customer AS (
    SELECT DISTINCT ON (run_date, customer_id) *
    FROM run JOIN raw_customer ON extracted_at < run_date LEFT JOIN place USING (address_id)
    ORDER BY extracted_at DESC, raw_id DESC
),
seen_staff AS (
    SELECT DISTINCT ON (run_date, staff_id) *
    FROM run JOIN raw_staff ON extracted_at < run_date LEFT JOIN place USING (address_id)
    ORDER BY extracted_at DESC, raw_id DESC
),
seen_store AS (
    SELECT DISTINCT ON (run_date, store_id) *
    FROM run JOIN raw_store ON extracted_at < run_date LEFT JOIN place USING (address_id)
    ORDER BY extracted_at DESC, raw_id DESC
),
-- Every distinct version of a restaurant order with its totals, and the latest of them.
order_version AS (
    SELECT *, gross * (100 - coalesce(discount_pct, 0)) * 0.01 AS net
    FROM (SELECT DISTINCT o.*,
                 coalesce((SELECT sum(quantity * unit_price) FROM dining_line l
                           WHERE l.order_id = o.order_id AND l.status <> 'cancelled'), 0) AS gross
          FROM raw_dining_order o)
),
dining_order AS (SELECT DISTINCT ON (order_id) * FROM order_version ORDER BY extracted_at DESC, raw_id DESC),
recipe AS (SELECT item_id, unnest(recipe, recursive := true) FROM menu_item),
consumption AS (
    SELECT r.ingredient_code, o.invoiced_at, l.quantity * r.quantity AS quantity
    FROM dining_line l JOIN dining_order o USING (order_id) JOIN recipe r USING (item_id)
    WHERE l.status <> 'cancelled' AND o.invoice_status = 'paid'
),
-- Every value of the sources' foreign keys, with the table that it refers to.
foreign_key AS (
    SELECT table_name, column_name,
           CASE column_name WHEN 'manager_staff_id' THEN 'raw_staff' WHEN 'cashier_id' THEN 'raw_staff'
                            WHEN 'order_id' THEN 'raw_dining_order' WHEN 'item_id' THEN 'menu_item'
                            WHEN 'inventory_id' THEN 'inventory' WHEN 'address_id' THEN 'address'
                            ELSE 'raw_' || column_name[:-4] END AS parent_table
    FROM (SELECT table_name, unnest(columns) AS column_name
          FROM (VALUES ('raw_rental', ['inventory_id', 'customer_id', 'staff_id']),
                       ('raw_payment', ['rental_id', 'customer_id', 'staff_id']),
                       ('raw_customer', ['address_id', 'store_id']), ('raw_staff', ['address_id', 'store_id']),
                       ('raw_store', ['address_id', 'manager_staff_id']), ('inventory', ['film_id', 'store_id']),
                       ('raw_dining_order', ['customer_id', 'staff_id', 'cashier_id']),
                       ('dining_line', ['order_id', 'item_id']), ('stock_line', ['staff_id']))
               AS t(table_name, columns))
),
source_row AS (
    SELECT 'raw_rental' AS table_name, rental_id AS row_id, to_json(t) AS content FROM rental t
    UNION ALL SELECT 'raw_payment', payment_id, to_json(t) FROM payment t
    UNION ALL SELECT 'raw_customer', customer_id, to_json(t) FROM customer t
    UNION ALL SELECT 'raw_staff', staff_id, to_json(t) FROM staff t
    UNION ALL SELECT 'raw_store', store_id, to_json(t) FROM store t
    UNION ALL SELECT 'inventory', inventory_id, to_json(t) FROM inventory t
    UNION ALL SELECT 'raw_dining_order', order_id, to_json(t) FROM dining_order t
    UNION ALL SELECT 'dining_line', line_id, to_json(t) FROM dining_line t
    UNION ALL SELECT 'stock_line', line_id, to_json(t) FROM stock_line t
    UNION ALL SELECT 'raw_film', film_id, NULL FROM film
    UNION ALL SELECT 'address', address_id, NULL FROM address
    UNION ALL SELECT 'menu_item', item_id, NULL FROM menu_item
),
checked_reference AS (
    SELECT r.*, p.row_id IS NULL AS is_broken
    FROM (SELECT table_name, row_id, column_name, parent_table, (content ->> column_name)::BIGINT AS named_id
          FROM source_row JOIN foreign_key USING (table_name)) r
         LEFT JOIN source_row p ON p.table_name = r.parent_table AND p.row_id = r.named_id
    WHERE named_id IS NOT NULL
)
