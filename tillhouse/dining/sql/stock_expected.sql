SELECT *, received - consumed AS expected_stock
FROM (SELECT ingredient_code,
             (SELECT min(branch_id) FROM stock_line s WHERE s.ingredient_code = i.ingredient_code) AS branch_id,
             (SELECT coalesce(sum(quantity), 0) FROM stock_line s
              WHERE s.ingredient_code = i.ingredient_code AND doc_type = 'receipt' AND doc_status = 'approved')
                 AS received,
             (SELECT coalesce(sum(quantity), 0) FROM consumption c WHERE c.ingredient_code = i.ingredient_code)
                 AS consumed
      FROM (SELECT ingredient_code FROM stock_line UNION SELECT ingredient_code FROM recipe) i
      WHERE ingredient_code IS NOT NULL)
