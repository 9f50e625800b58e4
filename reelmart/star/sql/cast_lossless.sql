SELECT movie_id, list_position,
       if(json_type(item, 'id') IN ('BIGINT', 'UBIGINT'), try_cast(item ->> 'id' AS BIGINT), NULL) AS person_id,
       item ->> 'name' AS actor_name, item ->> 'character' AS character_name
FROM (
    SELECT id AS movie_id, (generate_subscripts(items, 1) - 1)::INT AS list_position, unnest(items) AS item
    FROM movie_credits
    JOIN cell_readings ON cell = cast_list AND reading = 'lossless'
)
