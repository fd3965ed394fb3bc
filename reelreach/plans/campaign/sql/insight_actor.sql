-- The quoted text is the wording of the campaign's third sentence.
-- uses: top_actors, title_case
SELECT customer_id,
       given || ' ' || family AS actor_name,
       format(
           'You''ve watched {0} films featuring {1} {2}! Here are some other films {1} stars in that might interest you!',
           total_rent, given, family
       ) AS insight
FROM (
    SELECT customer_id, total_rent, coalesce(g.titled, '') AS given, coalesce(f.titled, '') AS family
    FROM top_actors
    LEFT JOIN title_case g ON g.id = actor_id AND g.source = 'first_name'
    LEFT JOIN title_case f ON f.id = actor_id AND f.source = 'last_name'
)
