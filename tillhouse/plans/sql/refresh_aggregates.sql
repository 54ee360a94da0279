SELECT agg_name, date_key, store_id,
       CASE WHEN agg_name IN ('by_customer', 'by_date') THEN customer_id END AS customer_id,
       CASE WHEN agg_name IN ('by_customer', 'by_staff') THEN staff_id END AS staff_id,
       CASE WHEN agg_name = 'by_product' THEN film_id END AS film_id,
       count(*) AS rental_count, sum(amount) AS total_amount,
       (sum(if(late_days > 0, 1, 0)) FILTER (agg_name = 'by_customer'))::BIGINT AS late_count
FROM (SELECT *, unnest(['by_customer', 'by_product', 'by_store', 'by_staff', 'by_date']) AS agg_name FROM sale)
GROUP BY 1, 2, 3, 4, 5, 6
