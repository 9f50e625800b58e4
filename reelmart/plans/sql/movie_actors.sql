SELECT movie_id, name AS actor_name FROM list_links WHERE cell_column = 'cast_list'
