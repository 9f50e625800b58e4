-- One row per movie: the greatest of its accepted rows.
SELECT *,
       year(released)::INT AS release_year,
       CASE WHEN revenue_value > 0 THEN revenue_value END AS known_revenue,
       CASE WHEN runtime_value > 0 THEN runtime_value END AS known_runtime,
       count(*) OVER (PARTITION BY movie_id) AS source_rows
FROM typed_rows
WHERE movie_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY movie_id
    ORDER BY id DESC, title DESC, imdb_id DESC, original_title DESC, overview DESC, homepage DESC, popularity DESC,
             release_date DESC, revenue DESC, runtime DESC, status DESC, genres DESC, spoken_languages DESC,
             production_companies DESC, production_countries DESC, vote_average DESC, vote_count DESC
)
