WITH compared AS (
    SELECT n.customer_id, o.customer_id IS NULL AS is_new,
           concat_ws(',',
               CASE WHEN n.address_id <> o.address_id THEN 'address_id' END,
               CASE WHEN n.active <> o.active THEN 'active' END,
               CASE WHEN n.store_id <> o.store_id THEN 'store_id' END,
               CASE WHEN lower(coalesce(n.city, '')) <> lower(coalesce(o.city, '')) THEN 'city' END,
               CASE WHEN lower(coalesce(n.country, '')) <> lower(coalesce(o.country, '')) THEN 'country' END,
               CASE WHEN lower(coalesce(n.email, '')) <> lower(coalesce(o.email, '')) THEN 'email' END) AS changed
    FROM (FROM customer LEFT JOIN place USING (address_id)) n
    LEFT JOIN seen_customer o ON o.customer_id = n.customer_id AND o.run_date = DATE '2006-01-01'
)
SELECT customer_id,
       CASE WHEN is_new THEN 'new' WHEN changed = '' THEN 'unchanged' WHEN changed = 'email' THEN 'overwrite'
            ELSE 'version' END AS change_type,
       if(is_new, '', changed) AS changed_columns
FROM compared
