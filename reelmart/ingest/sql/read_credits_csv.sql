SELECT file_path, if(good, fields[3], NULL) AS id, if(good, fields[1], NULL) AS cast_list,
       if(good, NULL, line) AS bad_line
FROM (SELECT *, well_quoted AND len(fields) = 3 AS good FROM landed_records WHERE feed = 'credits')
