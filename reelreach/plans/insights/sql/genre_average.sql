-- uses: genre_count
SELECT movie_genre,
       count(*) AS customers,
       sum(total_rent)::BIGINT AS total_rent,
       (sum(total_rent) // count(*))::BIGINT AS avg_rent
FROM genre_count
GROUP BY movie_genre
