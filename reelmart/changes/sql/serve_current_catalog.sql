WITH loads (load_number, cutoff_day, cutoff) AS (
    VALUES (1, DATE '2021-07-01', TIMESTAMPTZ '2021-07-01 00:00:00+00'),
           (2, DATE '2022-01-10', TIMESTAMPTZ '2022-01-10 00:00:00+00'),
           (3, DATE 'infinity', TIMESTAMPTZ 'infinity')
), decided AS (
    SELECT load_number, movie_id, removed, title, imdb_id, genres AS cell
    FROM usable_updates
    JOIN loads ON epoch_us(changed_at) < coalesce(epoch_us(cutoff), 9223372036854775807)
    QUALIFY row_number() OVER (PARTITION BY load_number, movie_id ORDER BY changed_at DESC, update_id DESC) = 1
), films AS (
    SELECT load_number, movie_id, title, imdb_id, names
    FROM (SELECT unnest([1, 2, 3]) AS load_number, movie_id, title, imdb_id FROM movie_records)
    ANTI JOIN decided USING (load_number, movie_id)
    LEFT JOIN (SELECT movie_id, list(genre) AS names FROM movie_genres GROUP BY movie_id) USING (movie_id)
    UNION ALL
    SELECT load_number, movie_id, title, imdb_id, names
    FROM decided
    LEFT JOIN (SELECT cell, names FROM cell_readings WHERE reading = 'repaired') USING (cell)
    WHERE NOT removed
), votes AS (
    SELECT load_number, movie_id, count(*) AS vote_count,
           try_cast(avg(rating)::VARCHAR AS DECIMAL(10, 1)) AS vote_average
    FROM ratings
    JOIN loads ON export_date < cutoff_day
    GROUP BY load_number, movie_id
), covers AS (
    SELECT load_number, imdb_id, last(cover_url ORDER BY asked_at, lookup_id) AS poster_url
    FROM poster_lookups
    JOIN loads ON epoch_us(asked_at) < coalesce(epoch_us(cutoff), 9223372036854775807)
    WHERE http_status = 200 AND cover_url IS NOT NULL
    GROUP BY load_number, imdb_id
)
SELECT load_number, movie_id, title, imdb_id, coalesce(list_sort(list_distinct(names)), []) AS genres,
       vote_count, vote_average, poster_url
FROM (SELECT * REPLACE (substr(imdb_id, 3, 100) AS imdb_id) FROM films)
LEFT JOIN votes USING (load_number, movie_id)
LEFT JOIN covers USING (load_number, imdb_id)
