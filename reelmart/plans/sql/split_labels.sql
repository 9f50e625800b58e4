SELECT genre, imdb_id,
       row_number() OVER (PARTITION BY genre ORDER BY imdb_id) AS place,
       count(*) OVER (PARTITION BY genre) AS genre_size,
       if(place <= genre_size // 5, 'test', 'training') AS split
FROM (SELECT DISTINCT name AS genre, short_id AS imdb_id FROM list_elements WHERE cell_column = 'genres')
WHERE genre IS NOT NULL
