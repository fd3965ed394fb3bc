-- uses: document_words
-- With the sources that fill first set aside, the rest share what remains; the highest such share is the right one.
WITH sources AS (
    SELECT source,
           sum(len(words))::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM document_words
    GROUP BY source
), shares AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))::DOUBLE
           / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS share
    FROM sources
    WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id,
       len(words) AS size,
       source_size,
       least(2 * source_size, weight * (SELECT max(share) FROM shares)) AS target
FROM document_words d JOIN sources s ON d.source IS NOT DISTINCT FROM s.source
