SELECT imdb_id, coalesce(early_url, covers.poster_url) AS poster_url,
       CASE WHEN early_url IS NOT NULL THEN 1 WHEN covers.poster_url IS NOT NULL THEN 2 END AS found_in_run,
       if(early_url IS NULL, 2, 1) AS times_asked
FROM (SELECT DISTINCT short_id AS imdb_id FROM accepted)
LEFT JOIN current_covers AS covers USING (imdb_id)
