-- uses: final_output, first_category_insights, movie_table, title_case
WITH slots AS (
    SELECT customer_id, unnest([*COLUMNS('_movie_')]) AS titled FROM (SELECT DISTINCT * FROM final_output)
), seen AS (
    SELECT customer_id, titled FROM movie_table JOIN title_case ON id = film_id AND source = 'title'
)
SELECT customer_id, 'repeated_row' AS problem FROM final_output GROUP BY customer_id HAVING count(*) > 1
UNION SELECT customer_id, 'empty_slot' FROM slots WHERE coalesce(titled, '') = ''
UNION SELECT customer_id, 'title_twice' FROM slots WHERE titled <> '' GROUP BY customer_id, titled HAVING count(*) > 1
UNION SELECT customer_id, 'seen_title' FROM slots JOIN seen USING (customer_id, titled) WHERE titled <> ''
UNION SELECT customer_id, 'no_second_genre' FROM final_output WHERE second_genre IS NULL
UNION SELECT customer_id, 'not_above_average'
      FROM final_output JOIN first_category_insights USING (customer_id)
      WHERE average_comparison <= 0
