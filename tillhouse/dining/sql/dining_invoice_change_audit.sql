SELECT order_id, raw_id, earlier.invoice_id AS invoice_id, extracted_at, invoice_status AS new_status,
       CASE WHEN invoice.invoice_id IS NULL THEN 'removed' WHEN invoice_status = 'refunded' THEN 'refund'
            WHEN invoice_status = 'paid' THEN 'edited' ELSE 'status_changed' END AS verdict,
       verdict = 'refund' AS allowed
FROM (SELECT *, struct_pack(invoice_id, cashier_id, invoiced_at, discount_pct, pay_method, invoice_status) AS invoice,
             lag(invoice) OVER (PARTITION BY order_id ORDER BY extracted_at, raw_id) AS earlier
      FROM order_version)
WHERE earlier.invoice_status = 'paid' AND invoice IS DISTINCT FROM earlier
