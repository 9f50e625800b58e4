-- The cast and crew entries that have a person id and a movie number.
SELECT try_cast(item ->> 'id' AS BIGINT) AS person_id, try_cast(id AS BIGINT) AS movie_id, cell_column,
       item ->> 'name' AS name, item ->> 'job' AS job
FROM credit_entries
WHERE json_type(item, 'id') IN ('BIGINT', 'UBIGINT') AND regexp_full_match(id, ' *[+-]?[0-9]+ *')
  AND person_id IS NOT NULL AND movie_id IS NOT NULL
