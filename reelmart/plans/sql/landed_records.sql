-- The records after the header of every delivery, with their unquoted fields.
WITH files AS (
    SELECT file_path, feed, list_filter(
        list_transform(
            if(feed IN ('movies_metadata', 'keywords'),
               regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\n])+'), string_split(csv_text, chr(10))),
            lambda line: regexp_replace(line, '\r$', '')
        ),
        lambda line: line <> ''
    ) AS lines
    FROM landing_files
)
SELECT file_path, feed, line, line = header AS repeats_header,
       regexp_full_match(',' || line, '(?:,(?:"(?:[^"]|"")*"|[^",]*))+') AS well_quoted,
       list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
       ) AS fields
FROM (SELECT file_path, feed, lines[1] AS header, unnest(lines[2:]) AS line FROM files)
