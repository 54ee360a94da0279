SELECT *, CASE WHEN spend >= gold_from THEN 'Gold' WHEN spend >= silver_from THEN 'Silver' ELSE 'Bronze' END
          AS customer_class
FROM (SELECT customer_id, coalesce(spend, 0) AS spend,
             (SELECT min(spend) FROM payer WHERE decile = 1) AS gold_from,
             (SELECT min(spend) FROM payer WHERE decile <= 3) AS silver_from
      FROM customer LEFT JOIN payer USING (customer_id))
