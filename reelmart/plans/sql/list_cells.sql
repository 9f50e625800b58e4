-- Every list cell that counts, beside its repaired text.
SELECT *, replace(replace(replace(cell, ': None', ': null'), '\''', ''), '\', '') AS repaired_cell
FROM (
    SELECT 'genres' AS cell_column, id, short_id, genres AS cell FROM accepted
    UNION ALL SELECT 'spoken_languages', id, short_id, spoken_languages FROM accepted
    UNION ALL SELECT 'production_companies', id, short_id, production_companies FROM accepted
    UNION ALL SELECT 'production_countries', id, short_id, production_countries FROM accepted
    UNION ALL SELECT 'keywords', id, NULL, keywords FROM movie_keywords
    UNION ALL SELECT 'cast_list', id, NULL, cast_list FROM movie_credits
    UNION ALL SELECT 'crew', id, NULL, crew FROM movie_credits
    UNION ALL SELECT 'landed_keywords', fields[1], NULL, fields[2] FROM landed_records WHERE feed = 'keywords'
    UNION ALL SELECT 'delivered_genres', id, NULL, genres FROM usable_updates WHERE NOT removed
    UNION ALL SELECT 'updated_genres', id, NULL, genres FROM last_updates WHERE NOT removed
)
