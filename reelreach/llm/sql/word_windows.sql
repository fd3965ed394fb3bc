-- uses: document_words
-- Every run of five words; a shorter text is one window.
SELECT doc_id, start, string_agg(word, ' ') OVER ahead AS five
FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM document_words)
WINDOW ahead AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
QUALIFY start = 1 OR count(*) OVER ahead = 5
