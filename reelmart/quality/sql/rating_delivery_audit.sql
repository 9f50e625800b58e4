SELECT export_date, delivered, delivered - coalesce(valid_rows, 0) AS invalid, coalesce(arrived, 0) AS new_votes,
       coalesce(valid_rows, 0) - coalesce(arrived, 0) AS repeats, coalesce(late, 0) AS late_votes, max_delay
FROM (SELECT export_date, count(*) AS delivered FROM ratings GROUP BY ALL)
LEFT JOIN (SELECT export_date, count(*) AS valid_rows FROM valid_ratings GROUP BY ALL) USING (export_date)
LEFT JOIN (
    SELECT first_export AS export_date, count(*) AS arrived, count(*) FILTER (first_export - vote_day > 1) AS late,
           max(first_export - vote_day)::INT AS max_delay
    FROM distinct_votes
    GROUP BY ALL
) USING (export_date)
