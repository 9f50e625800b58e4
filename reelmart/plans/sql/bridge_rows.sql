-- The rows of all six bridges without their keys.
SELECT table_name, id AS movie_id, name
FROM list_elements
JOIN (
    VALUES ('genres', 'DimGenre'), ('spoken_languages', 'DimLanguage'), ('production_companies', 'DimProdCompanies'),
           ('production_countries', 'DimProdCountries'), ('keywords', 'DimKeywords'), ('cast_list', 'DimCast')
) AS bridges (cell_column, table_name) USING (cell_column)
