-- The quoted text is the wording of the campaign's second sentence.
-- uses: second_category_insights
SELECT customer_id, movie_genre,
       format(
           'You''ve watched {} {} films making up {} of your entire viewing history!',
           total_rent,
           coalesce(movie_genre, ''),
           coalesce(regexp_replace(percentage::VARCHAR, '\.0$', ''), '')
       ) AS insight
FROM second_category_insights
