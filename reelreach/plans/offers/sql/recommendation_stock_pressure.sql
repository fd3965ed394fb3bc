-- uses: campaign_offers
SELECT film_id, title,
       count(*) FILTER (source = 'genre') AS genre_customers,
       count(*) FILTER (source = 'actor') AS actor_customers,
       copies,
       count(*) / copies AS customers_per_copy
FROM campaign_offers
JOIN film USING (film_id)
JOIN (SELECT film_id, count(*) AS copies FROM inventory GROUP BY film_id) USING (film_id)
GROUP BY film_id, title, copies
