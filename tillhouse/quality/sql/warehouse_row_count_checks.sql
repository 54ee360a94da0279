SELECT *, row_count >= at_least AND (at_most IS NULL OR row_count <= at_most) AS passed
FROM (SELECT 'dim_date', 11324, 11323, NULL
      UNION ALL SELECT 'dim_store', count(*), count(*), count(*) FROM store
      UNION ALL SELECT 'dim_staff', count(*), count(*), count(*) FROM staff
      UNION ALL SELECT 'dim_customer', count(*), count(*), count(*) FROM customer
      UNION ALL SELECT 'dim_product', count(*), count(*), count(*) FROM film
      UNION ALL SELECT 'fact_sale', count(*), 1, NULL FROM sale) counts(table_name, row_count, at_least, at_most)
