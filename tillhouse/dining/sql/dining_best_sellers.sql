SELECT item_id, row_number() OVER (ORDER BY sum(quantity) DESC, item_id)::INT AS position, name, category_name,
       sum(quantity)::BIGINT AS quantity, sum(quantity * unit_price) AS revenue,
       sum(unit_price) / count(*) AS avg_price, count(DISTINCT order_id) AS order_count
FROM dining_line l JOIN dining_order USING (order_id) JOIN menu_item USING (item_id)
WHERE invoice_status = 'paid' AND year(invoiced_at) IN (2005, 2006) AND l.status <> 'cancelled'
GROUP BY item_id, name, category_name QUALIFY position <= 10
