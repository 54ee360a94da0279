SELECT order_id, invoice_id, invoiced_at, table_id, c.full_name AS customer_name, s.full_name AS cashier_name, gross,
       discount_pct, gross - net AS discount_amount, net, pay_method, invoice_status
FROM dining_order o JOIN staff s ON s.staff_id = o.cashier_id LEFT JOIN customer c USING (customer_id)
WHERE invoice_id IS NOT NULL
