SELECT 'films' AS table_name, id AS key_value, COUNT(*) AS rows, COUNT(DISTINCT films) AS distinct_rows
FROM films GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'people' AS table_name, id AS key_value, COUNT(*) AS rows, COUNT(DISTINCT people) AS distinct_rows
FROM people GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'film_ratings' AS table_name, movie_id AS key_value, COUNT(*) AS rows, COUNT(DISTINCT film_ratings) AS distinct_rows
FROM film_ratings GROUP BY movie_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'film_genres' AS table_name, movie_id || '|' || genre AS key_value, COUNT(*) AS rows, COUNT(DISTINCT film_genres) AS distinct_rows
FROM film_genres GROUP BY movie_id, genre HAVING COUNT(*) > 1
UNION ALL
SELECT 'director_credits' AS table_name, movie_id || '|' || name_id AS key_value, COUNT(*) AS rows, COUNT(DISTINCT director_credits) AS distinct_rows
FROM director_credits GROUP BY movie_id, name_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'cast_credits' AS table_name, movie_id || '|' || name_id || '|' || category AS key_value, COUNT(*) AS rows, COUNT(DISTINCT cast_credits) AS distinct_rows
FROM cast_credits GROUP BY movie_id, name_id, category HAVING COUNT(*) > 1
