SELECT customer_id, count(*) AS award_count, sum(floor(net * 0.0001))::BIGINT AS points
FROM (SELECT * FROM order_version
      QUALIFY invoice_status = 'paid'
          AND lag(invoice_status) OVER (PARTITION BY order_id ORDER BY extracted_at, raw_id) IS DISTINCT FROM 'paid')
JOIN customer USING (customer_id) GROUP BY ALL
