-- The quoted text is the wording of the campaign's first sentence.
-- uses: first_category_insights
SELECT customer_id, movie_genre,
       format(
           'You''ve watched {0} {1} films, that''s {2} more than the Rental Co average and puts you in the top {3}% of {1} gurus!',
           coalesce(total_rent::VARCHAR, ''),
           coalesce(movie_genre, ''),
           coalesce(average_comparison::VARCHAR, ''),
           coalesce(percentile::BIGINT::VARCHAR, '')
       ) AS insight
FROM first_category_insights
