SELECT *, bad_rows = 0 AS passed
FROM (
    SELECT 'email', count(*), count(*) FILTER (NOT regexp_matches(email, '(?s).@.+\...')) FROM customer
    UNION ALL SELECT 'phone_unique', count(*), count(*) FILTER (phone <> '' AND users > 1)
    FROM (SELECT phone, count(*) OVER (PARTITION BY phone) AS users FROM address)
    UNION ALL SELECT 'item_name', count(*), count(*) FILTER (regexp_full_match(name, ' *')) FROM menu_item
    UNION ALL SELECT 'item_price', count(*), count(*) FILTER (price < 0) FROM menu_item
    UNION ALL SELECT 'line_quantity', count(*), count(*) FILTER (quantity < 1) FROM dining_line
    UNION ALL SELECT 'line_price', count(*), count(*) FILTER (unit_price < 0) FROM dining_line
    UNION ALL SELECT 'line_status', count(*),
        count(*) FILTER (status NOT IN ('waiting', 'preparing', 'done', 'cancelled')) FROM dining_line
    UNION ALL SELECT 'order_status', count(*),
        count(*) FILTER (status NOT IN ('processing', 'cooking', 'served', 'completed', 'cancelled')) FROM dining_order
    UNION ALL SELECT 'invoice_status', count(*),
        count(*) FILTER (invoice_status NOT IN ('unpaid', 'paid', 'refunded', 'cancelled')) FROM dining_order
    UNION ALL SELECT 'pay_method', count(*),
        count(*) FILTER (pay_method NOT IN ('cash', 'transfer', 'card', 'e_wallet', 'qr_code')) FROM dining_order
    UNION ALL SELECT 'discount', count(*), count(*) FILTER (discount_pct < 0 OR discount_pct > 100) FROM dining_order
    UNION ALL SELECT 'stock_quantity', count(*),
        count(*) FILTER (quantity < 0 OR quantity = 0 AND doc_type = 'receipt') FROM stock_line
) rules(rule_name, checked_rows, bad_rows)
