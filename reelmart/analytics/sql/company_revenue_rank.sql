WITH earners AS (
    SELECT movie_id, release_year, known_revenue, sum(known_revenue) OVER (PARTITION BY release_year) AS market
    FROM movie_records
    WHERE release_year IS NOT NULL AND known_revenue IS NOT NULL
), takings AS (
    SELECT release_year, name AS company, market, count(*) AS movies, sum(known_revenue)::DECIMAL(38, 0) AS revenue
    FROM earners
    JOIN list_links USING (movie_id)
    WHERE cell_column = 'production_companies'
    GROUP BY ALL
)
SELECT own.release_year, own.company, own.movies, own.revenue, own.revenue::DOUBLE / own.market AS market_share,
       (rank() OVER (PARTITION BY own.release_year ORDER BY own.revenue DESC))::INT AS revenue_rank,
       earlier.revenue AS previous_revenue
FROM takings AS own
LEFT JOIN takings AS earlier ON earlier.company = own.company AND earlier.release_year = own.release_year - 1
