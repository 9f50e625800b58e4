SELECT file_path, fields[3] AS id, fields[15] AS title, fields[4] AS imdb_id, fields[5] AS original_title,
       fields[6] AS overview, fields[2] AS homepage, fields[7] AS popularity, fields[10] AS release_date,
       fields[11] AS revenue, fields[12] AS runtime, fields[14] AS status, fields[1] AS genres,
       fields[13] AS spoken_languages, fields[8] AS production_companies, fields[9] AS production_countries,
       fields[16] AS vote_average, fields[17] AS vote_count
FROM landed_records
WHERE feed = 'movies_metadata'
