SELECT movie_id, vote_count, vote_average FROM vote_totals
