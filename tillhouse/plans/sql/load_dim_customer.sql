WITH spent AS (SELECT run_date, customer_id, sum(amount)::DECIMAL(14, 2) AS spend FROM seen_payment GROUP BY ALL),
boundary AS (
    SELECT run_date, tenths,
           round(s[pos // 10 + 1] + (pos % 10) * 0.1 * coalesce(s[pos // 10 + 2] - s[pos // 10 + 1], 0), 2) AS lowest
    FROM (SELECT *, tenths * (len(s) - 1) AS pos
          FROM (SELECT run_date, list(spend ORDER BY spend) AS s, unnest([9, 7]) AS tenths FROM spent GROUP BY 1))
),
compared AS (
    SELECT c.*,
           CASE (SELECT max(tenths) FROM boundary b WHERE b.run_date = c.run_date AND coalesce(spend, 0) >= lowest)
                WHEN 9 THEN 'Gold' WHEN 7 THEN 'Silver' ELSE 'Bronze' END AS customer_class,
           [coalesce(city, ''), coalesce(country, '')] AS tracked,
           tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY run_date) AS opens
    FROM seen_customer c LEFT JOIN spent USING (run_date, customer_id)
),
version AS (
    SELECT *, lead(run_date) OVER (PARTITION BY customer_id ORDER BY run_date) AS expiry_date FROM compared WHERE opens
)
SELECT 1000 + row_number() OVER (ORDER BY v.run_date, v.customer_id) AS customer_key, v.customer_id,
       v.first_name || ' ' || v.last_name AS full_name, newest.email, v.address, v.city, v.country,
       newest.customer_class, v.run_date AS effective_date, v.expiry_date, (v.expiry_date IS NULL)::INT AS is_current
FROM version v JOIN compared newest
     ON newest.customer_id = v.customer_id AND year(newest.run_date) = coalesce(year(v.expiry_date) - 1, 2007)
