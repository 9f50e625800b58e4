-- The members of the six dimensions without their keys.
SELECT dimension, name, count(*) AS movie_count
FROM list_links
JOIN movie_records USING (movie_id)
JOIN (
    VALUES ('genres', 'genre'), ('spoken_languages', 'language'), ('production_companies', 'company'),
           ('production_countries', 'country'), ('keywords', 'keyword'), ('cast_list', 'actor')
) AS dimensions (cell_column, dimension) USING (cell_column)
GROUP BY ALL
