SELECT row_index, (row_index * 5 // films)::INT AS shard, id, imdb_id
FROM (
    SELECT id, short_id AS imdb_id, count(*) OVER () AS films,
           row_number() OVER (ORDER BY id NULLS FIRST, short_id) - 1 AS row_index
    FROM accepted
)
