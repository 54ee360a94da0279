SELECT store_id, 'Store #' || store_id AS store_name, count(*) FILTER (return_date IS NULL) AS unreturned_count,
       coalesce(sum(replacement_cost) FILTER (return_date IS NULL), 0) AS cost_at_risk
FROM sale GROUP BY ALL
