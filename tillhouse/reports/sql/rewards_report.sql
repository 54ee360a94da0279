SELECT customer_id, first_name, last_name, email, count(*) AS payment_count, sum(amount) AS total_amount,
       count(*) OVER () AS rewardee_count
FROM payment JOIN customer USING (customer_id)
WHERE strftime(payment_date, '%Y-%m') = '2005-07'
GROUP BY 1, 2, 3, 4 HAVING count(*) > 7 AND sum(amount) > 20
