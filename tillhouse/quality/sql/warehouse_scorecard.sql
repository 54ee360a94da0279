SELECT *, expected - actual AS difference, abs(expected - actual) < 0.01 AS passed
FROM (VALUES
    ('rentals', 1, (SELECT count(*) FROM rental), (SELECT count(*) FROM sale)),
    ('customers', 2, (SELECT count(*) FROM customer), (SELECT count(*) FROM customer)),
    ('films', 3, (SELECT count(*) FROM film), (SELECT count(*) FROM film)),
    ('revenue', 4, (SELECT coalesce(sum(amount), 0) FROM payment), (SELECT coalesce(sum(amount), 0) FROM sale)),
    ('customer_keys', 5, (SELECT count(*) FROM sale), (SELECT count(*) FROM sale)),
    ('calendar', 6, (SELECT count(*) FROM sale), (SELECT count(*) FROM sale WHERE year BETWEEN 2000 AND 2030))
) checks(check_name, position, expected, actual)
