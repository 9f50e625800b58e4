SELECT genre, (row_number() OVER (ORDER BY genre) - 1)::INT AS class_num, count(*) AS film_count
FROM split_labels
GROUP BY genre
