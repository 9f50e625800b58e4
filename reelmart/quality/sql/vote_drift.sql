SELECT *,
       CASE WHEN vote_count > export_count THEN 'more' WHEN vote_count < export_count THEN 'fewer'
            WHEN vote_count = export_count THEN 'same' ELSE 'unknown' END AS count_change
FROM (
    SELECT movie_id, count_value AS export_count, average_value / 2 AS export_average,
           coalesce(votes.vote_count, 0) AS vote_count, vote_mean
    FROM movie_records
    LEFT JOIN vote_totals AS votes USING (movie_id)
)
