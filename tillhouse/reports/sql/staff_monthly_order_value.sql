SELECT staff_id, daily.store_id, year, month, full_name, sum(rentals)::BIGINT AS rental_count, sum(amount) AS revenue,
       round(sum(round(100 * amount / rentals)) / count(*))::BIGINT * 0.01 AS avg_daily_arpo,
       round(100 * sum(amount) / sum(rentals))::BIGINT * 0.01 AS arpo
FROM (SELECT staff_id, store_id, year, month, day, count(*) AS rentals, sum(amount) AS amount
      FROM sale GROUP BY ALL) daily
JOIN staff USING (staff_id) GROUP BY ALL
