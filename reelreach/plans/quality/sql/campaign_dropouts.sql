-- uses: final_output, top_category, movie_recommendations, top_actors, actor_recommendations
SELECT who AS customer_id,
       EXISTS (FROM top_category WHERE customer_id = who AND genre_rank = 1 AND movie_genre IS NULL) AS no_first_genre,
       NOT EXISTS (FROM top_category WHERE customer_id = who AND genre_rank = 2) AS no_second_genre,
       NOT EXISTS (FROM movie_recommendations WHERE customer_id = who) AS no_genre_offer,
       NOT EXISTS (FROM top_actors WHERE customer_id = who AND actor_id IS NOT NULL) AS no_actor,
       NOT EXISTS (FROM actor_recommendations WHERE customer_id = who) AS no_actor_offer
FROM (SELECT customer_id FROM rental EXCEPT SELECT customer_id FROM final_output) AS dropped (who)
WHERE who IS NOT NULL
