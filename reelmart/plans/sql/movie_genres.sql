SELECT movie_id, name AS genre FROM list_links WHERE cell_column = 'genres'
