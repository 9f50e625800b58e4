SELECT load_number::INT AS load_number, movie_id, count(*) FILTER (own_load = load_number) AS added,
       count(*) AS vote_count, try_cast(avg(rating)::VARCHAR AS DECIMAL(10, 1)) AS vote_average
FROM (
    SELECT *, unnest(generate_series(own_load, 3)) AS load_number
    FROM (
        SELECT *, CASE WHEN export_date < '2021-01-01' THEN 1 WHEN export_date < '2021-07-01' THEN 2 ELSE 3 END
                  AS own_load
        FROM ratings
    )
)
WHERE movie_id IS NOT NULL
GROUP BY load_number, movie_id
