SELECT id, title, short_id AS imdb_id, original_title, overview, homepage, popularity, release_date, revenue, runtime,
       status, votes.vote_count, votes.vote_average
FROM accepted
LEFT JOIN vote_totals AS votes USING (movie_id)
