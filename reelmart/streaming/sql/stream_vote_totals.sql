SELECT movie_id, title, votes.vote_count, votes.vote_average
FROM movie_records
LEFT JOIN vote_totals AS votes USING (movie_id)
