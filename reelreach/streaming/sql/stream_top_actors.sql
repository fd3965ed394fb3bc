-- uses: top_actors
SELECT * FROM top_actors
