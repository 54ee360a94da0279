SELECT *, counted - expected_stock AS variance
FROM (SELECT line_id, doc_id, doc_date, ingredient_code, quantity AS counted,
             (SELECT coalesce(sum(s.quantity), 0) FROM stock_line s
              WHERE s.ingredient_code = t.ingredient_code AND s.doc_date <= t.doc_date
                AND s.doc_type = 'receipt' AND s.doc_status = 'approved')
             - (SELECT coalesce(sum(c.quantity), 0) FROM consumption c
                WHERE c.ingredient_code = t.ingredient_code AND c.invoiced_at <= t.doc_date) AS expected_stock
      FROM stock_line t WHERE doc_type = 'stocktake')
