-- The update of each film that takes effect last.
SELECT *
FROM usable_updates
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, update_id DESC) = 1
