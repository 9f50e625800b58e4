-- Accepted rows with the values that their texts have, if any.
SELECT *,
       CASE WHEN regexp_full_match(release_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(release_date) >= '0001'
            THEN try_cast(trim(release_date) AS DATE) END AS released,
       CASE WHEN regexp_full_match(revenue, ' *[+-]?[0-9]+ *') THEN try_cast(revenue AS BIGINT) END AS revenue_value,
       CASE WHEN regexp_full_match(vote_count, ' *[+-]?[0-9]+ *')
            THEN try_cast(vote_count AS BIGINT) END AS count_value,
       CASE WHEN regexp_full_match(popularity, '[ 0-9eE.+-]+') AND isfinite(try_cast(popularity AS DOUBLE))
            THEN try_cast(popularity AS DOUBLE) END AS popularity_value,
       CASE WHEN regexp_full_match(runtime, '[ 0-9eE.+-]+') AND isfinite(try_cast(runtime AS DOUBLE))
            THEN try_cast(runtime AS DOUBLE) END AS runtime_value,
       CASE WHEN regexp_full_match(vote_average, '[ 0-9eE.+-]+') AND isfinite(try_cast(vote_average AS DOUBLE))
            THEN try_cast(vote_average AS DOUBLE) END AS average_value
FROM accepted
