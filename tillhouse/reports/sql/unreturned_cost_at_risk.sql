SELECT store_id, category_name, count(*) AS unreturned_count, sum(replacement_cost) AS cost_at_risk,
       round(100 * sum(replacement_cost) / count(*))::BIGINT * 0.01 AS avg_cost, min(day) AS first_rented,
       ((SELECT max(day) FROM sale) - min(day))::INT AS longest_days,
       sum(sum(replacement_cost)) OVER (PARTITION BY store_id) AS store_cost_at_risk
FROM sale WHERE return_date IS NULL GROUP BY 1, 2
