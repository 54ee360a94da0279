SELECT doc_id, min(doc_date) AS doc_date, min(doc_status) AS doc_status, min(supplier_id) AS supplier_id,
       count(*) AS line_count, round(coalesce(sum(quantity::DECIMAL(20, 3) * unit_price), 0), 2) AS total_amount
FROM stock_line WHERE doc_type = 'receipt' GROUP BY doc_id
