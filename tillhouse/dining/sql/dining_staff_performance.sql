SELECT staff_id, full_name, count(order_id) AS order_count, count(paid) AS invoice_count, sum(paid) AS revenue,
       sum(paid) / count(paid) AS avg_revenue
FROM staff
LEFT JOIN (SELECT *, CASE WHEN invoice_status = 'paid' AND year(invoiced_at) IN (2005, 2006) THEN net END AS paid
           FROM dining_order) USING (staff_id)
GROUP BY ALL
