SELECT rental_id, rental_date, return_date, inventory_id, customer_id, staff_id, amount, payment_date FROM paid_rental
