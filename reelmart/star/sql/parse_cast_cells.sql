SELECT id, repaired_cell AS repaired_text,
       list_transform(items, lambda item: {
           'id': if(json_type(item, 'id') IN ('BIGINT', 'UBIGINT'), try_cast(item ->> 'id' AS BIGINT), NULL),
           'name': item ->> 'name'
       }) AS actors
FROM list_cells
LEFT JOIN (SELECT * FROM cell_readings WHERE reading = 'repaired') USING (cell)
WHERE cell_column = 'cast_list'
