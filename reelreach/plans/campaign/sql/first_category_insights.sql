-- uses: category_percentile, genre_average
SELECT p.customer_id, p.movie_genre, p.total_rent, p.total_rent - a.avg_rent AS average_comparison, p.percentile
FROM category_percentile p
RIGHT JOIN genre_average a ON a.movie_genre = p.movie_genre
