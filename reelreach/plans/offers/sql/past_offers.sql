-- What each rule would have offered on the day of the campaign.
-- rentals: rentals_before_campaign
-- uses: movie_recommendations, popular_movie_recommendations, actor_recommendations
SELECT * FROM (
    SELECT 'least_rented' AS strategy, customer_id, film_id FROM movie_recommendations
    UNION SELECT 'most_rented', customer_id, film_id FROM popular_movie_recommendations
    UNION SELECT 'actor', customer_id, film_id FROM actor_recommendations
)
WHERE customer_id IS NOT NULL
