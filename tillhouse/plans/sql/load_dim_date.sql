SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS date, (dayofweek(d) + 1)::INT AS day_of_week,
       dayname(d) AS day_name, day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year,
       week(d)::INT AS week_of_year, month(d)::INT AS month_of_year, monthname(d) AS month_name,
       quarter(d)::INT AS quarter_of_year, year(d)::INT AS year, (isodow(d) >= 6)::INT AS is_weekend,
       (holiday IS NOT NULL)::INT AS is_special_day, holiday AS special_day
FROM generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(d)
LEFT JOIN (VALUES ('01-01', 'Tet Duong Lich'), ('04-30', 'Ngay Giai Phong Mien Nam'), ('05-01', 'Quoc Te Lao Dong'),
                  ('09-02', 'Quoc Khanh'), ('11-24', 'Ngay Van Hoa Viet Nam'), ('12-25', 'Giang Sinh'))
     holidays(month_day, holiday) ON strftime(d, '%m-%d') = month_day
UNION ALL
SELECT -1, DATE '1900-01-01', 0, 'Unknown', 0, 0, 0, 0, 'Unknown', 0, 0, 0, 0, 'Chua tra dia'
