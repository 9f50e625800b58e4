SELECT file_path, field, count(fields[place]) AS filled,
       CASE WHEN filled = 0 THEN 'string'
            WHEN filled = count(*) FILTER (wholes[place] BETWEEN -2147483648 AND 2147483647) THEN 'int'
            WHEN filled = count(wholes[place]) THEN 'bigint'
            WHEN filled = count(numbers[place]) THEN 'double'
            ELSE 'string' END AS inferred_type,
       filled - if(field = 'rating', count(numbers[place]), count(wholes[place])) AS misfits
FROM (
    SELECT file_path, unnest(['userId', 'movieId', 'rating', 'timestamp']) AS field, unnest([1, 2, 3, 4]) AS place
    FROM landing_files
    WHERE feed = 'ratings'
)
LEFT JOIN landed_rating_lines USING (file_path)
GROUP BY file_path, field
