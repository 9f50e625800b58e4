-- The elements of each distinct cell that parses, read 'plain', 'repaired' or (cast only) 'lossless'.
-- The text is cut into tokens, which are respelt as strict JSON up to the bracket that closes the first value.
WITH texts AS (
    SELECT cell, 'plain' AS reading, cell AS content FROM list_cells
    UNION SELECT cell, 'repaired', repaired_cell FROM list_cells
    UNION SELECT cell, 'lossless', cell FROM list_cells WHERE cell_column = 'cast_list'
), numbered AS MATERIALIZED (
    SELECT cell, reading, regexp_replace(content, '^\s+', '') AS content, row_number() OVER () AS text_no
    FROM texts
    WHERE regexp_matches(texts.content, '^\s*[\[{]')
), tokens AS (
    SELECT text_no, reading = 'lossless' AS lossless, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(content, '"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"''\[\]{}]+|.') AS parts
        FROM numbered
    )
), respelt AS (
    SELECT text_no, place,
           sum((token IN ('[', '{'))::INT - (token IN (']', '}'))::INT)
               OVER (PARTITION BY text_no ORDER BY place) AS depth,
           CASE
               WHEN length(token) > 1 AND token[1] IN ('"', '''') THEN concat('"', array_to_string(list_transform(
                   regexp_extract_all(token[2:-2], '\\.|"|[^\\"]+'),
                   lambda piece: CASE WHEN piece = '\''' THEN '''' WHEN piece = '"' THEN '\"'
                                      WHEN piece = '\x' AND lossless THEN '\u00' ELSE piece END
               ), ''), '"')
               WHEN lossless THEN replace(token, 'None', 'null')
               ELSE token
           END AS spelling
    FROM tokens
), documents AS (
    SELECT text_no, string_agg(spelling, '' ORDER BY place) AS document
    FROM (SELECT * FROM respelt QUALIFY place <= min(place) FILTER (depth = 0) OVER (PARTITION BY text_no))
    GROUP BY text_no
)
SELECT cell, reading, items, list_transform(items, lambda item: item ->> 'name') AS names
FROM (
    SELECT text_no,
           CASE WHEN json_valid(document)
                THEN json_extract(if(document[1] = '{', '[' || document || ']', document), '$[*]') END AS items
    FROM documents
)
JOIN numbered USING (text_no)
WHERE len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0
