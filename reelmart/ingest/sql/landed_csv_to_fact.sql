SELECT id, title, substr(imdb_id, 3, 100) AS imdb_id, original_title, overview, homepage, popularity, release_date,
       revenue, runtime, status, votes.vote_count, votes.vote_average
FROM landed_metadata
LEFT JOIN (
    SELECT wholes[2] AS movie_id, count(*) AS vote_count,
           try_cast(avg(numbers[3])::VARCHAR AS DECIMAL(10, 1)) AS vote_average
    FROM landed_rating_lines
    WHERE good
    GROUP BY ALL
) AS votes ON movie_id = if(regexp_full_match(id, ' *[+-]?[0-9]+ *'), try_cast(id AS BIGINT), NULL)
WHERE imdb_id NOT IN ('0', 'tt0113002', 'tt2423504', 'tt2622826')
