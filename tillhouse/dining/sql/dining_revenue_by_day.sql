SELECT invoiced_at::DATE AS day, count(*) AS order_count, count(DISTINCT invoice_id) AS invoice_count,
       sum(gross) AS gross, sum(gross) - sum(net) AS discount_amount, sum(net) AS net,
       coalesce(sum(net) FILTER (pay_method = 'cash'), 0) AS cash,
       coalesce(sum(net) FILTER (pay_method = 'transfer'), 0) AS transfer,
       coalesce(sum(net) FILTER (pay_method = 'card'), 0) AS card,
       coalesce(sum(net) FILTER (pay_method IN ('e_wallet', 'qr_code')), 0) AS online
FROM dining_order WHERE invoice_status = 'paid' AND year(invoiced_at) IN (2005, 2006) GROUP BY 1
