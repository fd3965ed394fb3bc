-- uses: top_category, movie_table, unseen_genre_films
SELECT customer_id, genre_rank, movie_genre,
       (SELECT count(DISTINCT film_id) FROM movie_table m WHERE m.movie_genre = t.movie_genre) AS candidate_films,
       (SELECT count(*) FROM unseen_genre_films u
        WHERE u.customer_id IS NOT DISTINCT FROM t.customer_id AND u.genre_rank = t.genre_rank) AS unseen_films
FROM top_category t
