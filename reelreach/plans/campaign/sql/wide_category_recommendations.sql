-- uses: movie_recommendations, title_case
SELECT customer_id,
       max(titled) FILTER ((genre_rank, recomendation_order) = (1, 1)) AS genre_1_movie_1,
       max(titled) FILTER ((genre_rank, recomendation_order) = (1, 2)) AS genre_1_movie_2,
       max(titled) FILTER ((genre_rank, recomendation_order) = (1, 3)) AS genre_1_movie_3,
       max(titled) FILTER ((genre_rank, recomendation_order) = (2, 1)) AS genre_2_movie_1,
       max(titled) FILTER ((genre_rank, recomendation_order) = (2, 2)) AS genre_2_movie_2,
       max(titled) FILTER ((genre_rank, recomendation_order) = (2, 3)) AS genre_2_movie_3
FROM movie_recommendations
JOIN title_case ON id = film_id AND source = 'title'
GROUP BY customer_id
