-- Each short id's cover by all answers, and by those before the first run of 10 January 2022.
SELECT imdb_id,
       last(cover_url ORDER BY asked_at, lookup_id) AS poster_url,
       last(cover_url ORDER BY asked_at, lookup_id)
           FILTER (asked_at < TIMESTAMPTZ '2022-01-10 00:00:00+00') AS early_url
FROM poster_lookups
WHERE http_status = 200 AND cover_url IS NOT NULL
GROUP BY imdb_id
