SELECT movie_id, title, short_id AS imdb_id, status, released AS release_date, popularity_value AS popularity,
       known_revenue AS revenue, known_runtime AS runtime, source_rows
FROM movie_records
