-- uses: top_category
SELECT * FROM top_category
