-- uses: insight_genre_1, insight_genre_2, insight_actor, wide_category_recommendations, wide_actor_recommendations
SELECT customer_id,
       first_genre, genre_1_movie_1, genre_1_movie_2, genre_1_movie_3,
       second_genre, genre_2_movie_1, genre_2_movie_2, genre_2_movie_3,
       actor, actor_movie_1, actor_movie_2, actor_movie_3,
       insight_genre_1, insight_genre_2, insight_actor
FROM insight_genre_1 AS favourite (customer_id, first_genre, insight_genre_1)
JOIN insight_genre_2 AS runner_up (customer_id, second_genre, insight_genre_2) USING (customer_id)
JOIN insight_actor AS star (customer_id, actor, insight_actor) USING (customer_id)
JOIN wide_category_recommendations USING (customer_id)
JOIN wide_actor_recommendations USING (customer_id)
