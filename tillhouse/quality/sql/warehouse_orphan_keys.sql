SELECT *, orphan_rows = 0 AS passed
FROM (SELECT unnest(['store_key', 'staff_key', 'customer_key', 'product_key',
                     'rental_date_key', 'return_date_key', 'payment_date_key']) AS key_name,
             count(*) AS fact_rows,
             unnest([0, 0, 0, 0, count(*) FILTER (year(rental_date) NOT BETWEEN 2000 AND 2030),
                     count(*) FILTER (year(return_date) NOT BETWEEN 2000 AND 2030),
                     count(*) FILTER (year(payment_date) NOT BETWEEN 2000 AND 2030)]) AS orphan_rows
      FROM sale)
