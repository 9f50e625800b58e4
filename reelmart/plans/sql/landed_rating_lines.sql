-- Lines of the ratings feed, with each field read as a whole number and as a number.
SELECT file_path, line, fields,
       list_transform(
           fields, lambda field: if(regexp_full_match(field, ' *[+-]?[0-9]+ *'), try_cast(field AS BIGINT), NULL)
       ) AS wholes,
       list_transform(fields, lambda field: if(
           regexp_full_match(field, '[ 0-9eE.+-]+') AND isfinite(try_cast(field AS DOUBLE)),
           try_cast(field AS DOUBLE), NULL
       )) AS numbers,
       well_quoted AND len(fields) = 4
           AND list_count(fields) = list_count([wholes[1], wholes[2], numbers[3], wholes[4]]) AS good
FROM landed_records
WHERE feed = 'ratings' AND NOT repeats_header
