-- Metadata rows that pass the reject list, with their movie number and short id.
SELECT *,
       CASE WHEN regexp_full_match(id, ' *[+-]?[0-9]+ *') THEN try_cast(id AS BIGINT) END AS movie_id,
       substr(imdb_id, 3, 100) AS short_id
FROM movies_metadata
WHERE imdb_id NOT IN ('0', 'tt0113002', 'tt2423504', 'tt2622826')
