SELECT table_id, order_id, if(order_id IS NULL, 'free', 'busy') AS occupancy, ordered_at, full_name AS customer_name,
       (SELECT count(*) FROM dining_line l WHERE l.order_id = o.order_id AND l.status <> 'cancelled') AS line_count
FROM (SELECT DISTINCT table_id FROM dining_order)
LEFT JOIN (SELECT * FROM dining_order WHERE status IN ('processing', 'cooking', 'served')) o USING (table_id)
LEFT JOIN customer USING (customer_id)
