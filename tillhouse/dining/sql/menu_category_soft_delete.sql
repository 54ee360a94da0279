SELECT category_id, min(category_name) AS category_name, count(*) AS item_count,
       count(*) FILTER (active) AS active_items, if(active_items > 0, 'refused', 'deactivated') AS outcome,
       active_items > 0 AND bool_or(category_active) AS active_after
FROM menu_item GROUP BY category_id
