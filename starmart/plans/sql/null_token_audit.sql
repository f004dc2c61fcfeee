SELECT 'films' AS table_name, 'id' AS column_name,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE id = '') AS empty_rows,
       COUNT(*) FILTER (WHERE upper(trim(id)) = 'NULL') AS null_text_rows,
       COUNT(*) FILTER (WHERE id <> trim(id)) AS padded_rows
FROM films
UNION ALL
SELECT 'films' AS table_name, 'title' AS column_name,
       COUNT(*) FILTER (WHERE title IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE title = '') AS empty_rows,
       COUNT(*) FILTER (WHERE upper(trim(title)) = 'NULL') AS null_text_rows,
       COUNT(*) FILTER (WHERE title <> trim(title)) AS padded_rows
FROM films
UNION ALL
SELECT 'films' AS table_name, 'country' AS column_name,
       COUNT(*) FILTER (WHERE country IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE country = '') AS empty_rows,
       COUNT(*) FILTER (WHERE upper(trim(country)) = 'NULL') AS null_text_rows,
       COUNT(*) FILTER (WHERE country <> trim(country)) AS padded_rows
FROM films
UNION ALL
SELECT 'films' AS table_name, 'worldwide_gross_income' AS column_name,
       COUNT(*) FILTER (WHERE worldwide_gross_income IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE worldwide_gross_income = '') AS empty_rows,
       COUNT(*) FILTER (WHERE upper(trim(worldwide_gross_income)) = 'NULL') AS null_text_rows,
       COUNT(*) FILTER (WHERE worldwide_gross_income <> trim(worldwide_gross_income)) AS padded_rows
FROM films
UNION ALL
SELECT 'films' AS table_name, 'languages' AS column_name,
       COUNT(*) FILTER (WHERE languages IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE languages = '') AS empty_rows,
       COUNT(*) FILTER (WHERE upper(trim(languages)) = 'NULL') AS null_text_rows,
       COUNT(*) FILTER (WHERE languages <> trim(languages)) AS padded_rows
FROM films
UNION ALL
SELECT 'films' AS table_name, 'production_company' AS column_name,
       COUNT(*) FILTER (WHERE production_company IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE production_company = '') AS empty_rows,
       COUNT(*) FILTER (WHERE upper(trim(production_company)) = 'NULL') AS null_text_rows,
       COUNT(*) FILTER (WHERE production_company <> trim(production_company)) AS padded_rows
FROM films
UNION ALL
SELECT 'people' AS table_name, 'id' AS column_name,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE id = '') AS empty_rows,
       COUNT(*) FILTER (WHERE upper(trim(id)) = 'NULL') AS null_text_rows,
       COUNT(*) FILTER (WHERE id <> trim(id)) AS padded_rows
FROM people
UNION ALL
SELECT 'people' AS table_name, 'name' AS column_name,
       COUNT(*) FILTER (WHERE name IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE name = '') AS empty_rows,
       COUNT(*) FILTER (WHERE upper(trim(name)) = 'NULL') AS null_text_rows,
       COUNT(*) FILTER (WHERE name <> trim(name)) AS padded_rows
FROM people
UNION ALL
SELECT 'people' AS table_name, 'known_for_movies' AS column_name,
       COUNT(*) FILTER (WHERE known_for_movies IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE known_for_movies = '') AS empty_rows,
       COUNT(*) FILTER (WHERE upper(trim(known_for_movies)) = 'NULL') AS null_text_rows,
       COUNT(*) FILTER (WHERE known_for_movies <> trim(known_for_movies)) AS padded_rows
FROM people
