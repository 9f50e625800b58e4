WITH numbered AS (
    SELECT source_table, if(regexp_full_match(id, ' *[+-]?[0-9]+ *'), try_cast(id AS BIGINT), NULL) AS movie_id
    FROM (
        SELECT 'ratings' AS source_table, movie_id::VARCHAR AS id FROM ratings
        UNION ALL SELECT 'movie_credits', id FROM movie_credits
        UNION ALL SELECT 'movie_keywords', id FROM movie_keywords
        UNION ALL SELECT 'movies_metadata', id FROM movies_metadata
    )
)
SELECT source_table, movie_id,
       CASE WHEN movie_id IS NULL THEN 'no_id'
            WHEN movie_id IN (SELECT movie_id FROM numbered WHERE source_table = 'movies_metadata') THEN 'rejected'
            ELSE 'unknown' END AS reason,
       count(*) AS row_count
FROM numbered
ANTI JOIN accepted USING (movie_id)
WHERE source_table <> 'movies_metadata'
GROUP BY source_table, movie_id
