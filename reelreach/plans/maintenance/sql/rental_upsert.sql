SELECT DISTINCT ON (rental_id) *
FROM rental
ORDER BY rental_id, last_update DESC NULLS LAST, customer_id DESC NULLS LAST,
         inventory_id DESC NULLS LAST, rental_date DESC NULLS LAST
