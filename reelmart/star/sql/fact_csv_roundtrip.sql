SELECT nullif(id, '') AS id, nullif(title, '') AS title, nullif(short_id, '') AS imdb_id,
       nullif(original_title, '') AS original_title, nullif(overview, '') AS overview,
       nullif(homepage, '') AS homepage, nullif(popularity, '') AS popularity,
       nullif(release_date, '') AS release_date, nullif(revenue, '') AS revenue, nullif(runtime, '') AS runtime,
       nullif(status, '') AS status, votes.vote_count, votes.vote_average
FROM accepted
LEFT JOIN vote_totals AS votes USING (movie_id)
