SELECT line_id, order_id, table_id, ordered_at, o.status AS order_status, name AS item_name, category_name, quantity,
       l.note, l.status AS line_status, full_name AS waiter_name
FROM dining_line l JOIN dining_order o USING (order_id) JOIN menu_item USING (item_id) JOIN staff USING (staff_id)
WHERE l.status IN ('waiting', 'preparing') AND o.status IN ('processing', 'cooking')
