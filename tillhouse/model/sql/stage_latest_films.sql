SELECT film_id, category_name, title, description, release_year, rental_duration, rental_rate, replacement_cost,
       rating, language, extracted_at
FROM film
