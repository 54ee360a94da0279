SELECT if(year(rental_date) BETWEEN 2000 AND 2030, strftime(rental_date, '%Y%m')::INT, 0) AS rental_month,
       if(year(return_date) BETWEEN 2000 AND 2030, strftime(return_date, '%Y%m')::INT, 0) AS return_month,
       if(year(payment_date) BETWEEN 2000 AND 2030, strftime(payment_date, '%Y%m')::INT, 0) AS payment_month,
       if(year(rental_date) BETWEEN 2000 AND 2030 AND isodow(rental_date) >= 6, 1, 0) AS rental_is_weekend,
       count(*) AS rental_count, sum(amount) AS total_amount
FROM sale GROUP BY ALL
