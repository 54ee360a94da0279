SELECT count(*) AS days, min(d)::DATE AS first_day, max(d)::DATE AS last_day,
       count(*) FILTER (isodow(d) >= 6) AS weekend_days,
       count(*) FILTER (strftime(d, '%m-%d') IN ('01-01', '04-30', '05-01', '09-02', '11-24', '12-25')) AS special_days,
       (SELECT count(DISTINCT rental_date::DATE) FROM rental WHERE year(rental_date) NOT BETWEEN 2000 AND 2030)
           AS missing_rental_days
FROM generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY) calendar(d)
