-- The record of downloads without the locations.
SELECT imdb_id, poster_url,
       CASE WHEN poster_url IS NULL THEN 'no_cover' WHEN image_bytes IS NULL THEN 'no_file' ELSE 'stored' END
       AS outcome,
       octet_length(image_bytes) AS byte_count, sha256(image_bytes) AS sha256
FROM (SELECT DISTINCT short_id AS imdb_id FROM accepted)
LEFT JOIN current_covers USING (imdb_id)
LEFT JOIN poster_files ON url = poster_url
