WITH timeline AS (
    SELECT movie_id, changed_at AS valid_from, title, status, revenue, removed
    FROM usable_updates
    QUALIFY row_number() OVER (PARTITION BY movie_id, changed_at ORDER BY update_id DESC) = 1
    UNION ALL SELECT movie_id, NULL, title, status, revenue, false FROM movie_records
), turns AS (
    SELECT *
    FROM (SELECT *, if(removed, 'absent', to_json([title, status, revenue])::VARCHAR) AS state FROM timeline)
    QUALIFY state <> lag(state, 1, 'absent') OVER (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)
)
SELECT movie_id, (row_number() OVER (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST))::INT AS version,
       title, status, revenue, timezone('UTC', valid_from) AS valid_from, timezone('UTC', valid_to) AS valid_to
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM turns)
WHERE NOT removed
