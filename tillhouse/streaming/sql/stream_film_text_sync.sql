SELECT film_id, title, description FROM film WHERE deleted_at IS NULL
