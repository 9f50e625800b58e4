SELECT id, imdb_id, 'rejected' AS rule
FROM movies_metadata
WHERE imdb_id IS NULL OR imdb_id IN ('0', 'tt0113002', 'tt2423504', 'tt2622826')
UNION ALL SELECT id, imdb_id, 'bad_id' FROM accepted WHERE movie_id IS NULL
UNION ALL SELECT id, imdb_id, 'repeated_id' FROM accepted QUALIFY count(movie_id) OVER (PARTITION BY movie_id) > 1
UNION ALL SELECT id, imdb_id, 'bad_imdb_id' FROM accepted WHERE NOT regexp_full_match(imdb_id, 'tt[0-9]+')
UNION ALL
SELECT id, imdb_id, 'shared_imdb_id' FROM accepted QUALIFY count(DISTINCT movie_id) OVER (PARTITION BY imdb_id) > 1
UNION ALL SELECT id, imdb_id, 'bad_date' FROM typed_rows WHERE release_date IS NOT NULL AND released IS NULL
UNION ALL
SELECT id, imdb_id, 'bad_number'
FROM typed_rows
WHERE list_count([popularity, runtime, revenue]) > list_count([popularity_value, runtime_value, revenue_value])
