SELECT movie_id, title,
       coalesce(list(name ORDER BY name) FILTER (cell_column = 'genres'), []) AS genres,
       coalesce(list(name ORDER BY name) FILTER (cell_column = 'spoken_languages'), []) AS languages,
       coalesce(list(name ORDER BY name) FILTER (cell_column = 'production_companies'), []) AS companies,
       coalesce(list(name ORDER BY name) FILTER (cell_column = 'production_countries'), []) AS countries,
       coalesce(list(name ORDER BY name) FILTER (cell_column = 'keywords'), []) AS keywords,
       coalesce(list(name ORDER BY name) FILTER (cell_column = 'cast_list'), []) AS actors,
       votes.vote_count, poster_url
FROM movie_records
LEFT JOIN list_links USING (movie_id)
LEFT JOIN vote_totals AS votes USING (movie_id)
LEFT JOIN current_covers AS covers ON covers.imdb_id = short_id
GROUP BY movie_id, title, votes.vote_count, poster_url
