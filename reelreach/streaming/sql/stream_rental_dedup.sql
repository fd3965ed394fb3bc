SELECT DISTINCT rental_id, customer_id, inventory_id, rental_date FROM rental
