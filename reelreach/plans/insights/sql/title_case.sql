-- Character by character: upper case unless the one before is a letter, a digit or from code 127 up.
SELECT *,
       CASE WHEN original = '' THEN '' ELSE array_to_string(
           list_transform(
               list_zip(string_split(lower(original), ''), string_split(' ' || original, ''), true),
               lambda pair: CASE
                   WHEN unicode(pair[2]) >= 127 OR pair[2] SIMILAR TO '[0-9A-Za-z]' THEN pair[1] ELSE upper(pair[1])
               END
           ), ''
       ) || left(original, 0) END AS titled
FROM (
    SELECT 'title' AS source, film_id AS id, title AS original FROM film
    UNION ALL SELECT 'first_name', actor_id, first_name FROM actor
    UNION ALL SELECT 'last_name', actor_id, last_name FROM actor
)
