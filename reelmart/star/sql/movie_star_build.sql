SELECT 'FactMovies' AS table_name, id AS movie_id, title AS name, votes.vote_count, votes.vote_average
FROM accepted
LEFT JOIN vote_totals AS votes USING (movie_id)
UNION ALL
SELECT table_name, movie_id, name, NULL, NULL FROM bridge_rows WHERE table_name <> 'DimCast'
