SELECT row_index, shard, id, imdb_id, poster_url FROM sharded_films LEFT JOIN current_covers USING (imdb_id)
