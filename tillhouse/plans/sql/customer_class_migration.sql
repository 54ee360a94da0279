WITH spent AS (
    SELECT run_date, customer_id, sum(amount)::DECIMAL(14, 2) AS spend,
           ntile(10) OVER (PARTITION BY run_date ORDER BY sum(amount) DESC, customer_id) AS decile
    FROM seen_payment GROUP BY run_date, customer_id
),
boundary AS (
    SELECT 'percentile' AS class_rule, run_date, tenths,
           round(s[pos // 10 + 1] + (pos % 10) * 0.1 * coalesce(s[pos // 10 + 2] - s[pos // 10 + 1], 0), 2) AS lowest
    FROM (SELECT *, tenths * (len(s) - 1) AS pos
          FROM (SELECT run_date, list(spend ORDER BY spend) AS s, unnest([9, 7]) AS tenths FROM spent GROUP BY 1))
    UNION ALL
    SELECT 'threshold', run_date, tenths, min(spend)
    FROM spent JOIN (VALUES (9), (7)) AS t(tenths) ON decile <= 10 - tenths GROUP BY ALL
),
classed AS (
    SELECT class_rule, run_date, customer_id, coalesce(spend, 0) AS paid,
           CASE WHEN class_rule = 'decile' THEN CASE WHEN decile = 1 THEN 9 WHEN decile <= 4 THEN 7 END
                ELSE (SELECT max(tenths) FROM boundary b
                      WHERE b.class_rule = r.class_rule AND b.run_date = c.run_date AND coalesce(spend, 0) >= lowest)
           END AS reached
    FROM seen_customer c LEFT JOIN spent USING (run_date, customer_id),
         (VALUES ('decile'), ('threshold'), ('percentile')) AS r(class_rule)
),
moved AS (
    SELECT *, lag(new_class, 1, 'none') OVER (PARTITION BY class_rule, customer_id ORDER BY run_date) AS old_class
    FROM (SELECT *, CASE reached WHEN 9 THEN 'Gold' WHEN 7 THEN 'Silver' ELSE 'Bronze' END AS new_class FROM classed)
)
SELECT class_rule, run_date, old_class, new_class, count(*) AS customer_count, sum(paid) AS total_spend
FROM moved GROUP BY ALL
