SELECT row_index, shard, id, imdb_id, if(shard = 2, poster_url, early_url) AS poster_url
FROM sharded_films
LEFT JOIN current_covers USING (imdb_id)
