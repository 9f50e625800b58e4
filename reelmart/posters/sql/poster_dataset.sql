SELECT genre, imdb_id, split, split || '/' || genre || '/' || imdb_id || '.jpg' AS path,
       octet_length(image_bytes) AS byte_count
FROM split_labels
JOIN current_covers USING (imdb_id)
JOIN poster_files ON url = poster_url
WHERE image_bytes IS NOT NULL
