SELECT customer_class, count(*) AS member_count,
       round(10000 * count(*) / sum(count(*)) OVER ())::BIGINT * 0.01 AS share_pct
FROM percentile_class GROUP BY customer_class
