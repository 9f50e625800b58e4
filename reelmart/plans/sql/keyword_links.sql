SELECT movie_id, name AS keyword FROM list_links WHERE cell_column = 'keywords'
