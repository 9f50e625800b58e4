-- Updates that name a movie number and are removals or accepted rows.
SELECT *, try_cast(id AS BIGINT) AS movie_id
FROM metadata_updates
WHERE regexp_full_match(id, ' *[+-]?[0-9]+ *')
  AND try_cast(id AS BIGINT) IS NOT NULL
  AND (removed OR imdb_id NOT IN ('0', 'tt0113002', 'tt2423504', 'tt2622826'))
