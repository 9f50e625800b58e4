SELECT file_path, wholes[1] AS user_id, wholes[2] AS movie_id, numbers[3] AS rating, wholes[4] AS rated_at,
       NULL AS bad_line
FROM landed_rating_lines
WHERE good
UNION ALL
SELECT file_path, NULL, NULL, NULL, NULL, line FROM landed_rating_lines WHERE NOT good
