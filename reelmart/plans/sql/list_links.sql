-- The distinct non-null names of each movie number and list column.
SELECT DISTINCT cell_column, try_cast(id AS BIGINT) AS movie_id, name
FROM list_elements
WHERE name IS NOT NULL AND regexp_full_match(id, ' *[+-]?[0-9]+ *') AND try_cast(id AS BIGINT) IS NOT NULL
