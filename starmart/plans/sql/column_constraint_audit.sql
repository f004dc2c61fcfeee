SELECT * FROM (
SELECT 'films' AS table_name, 'id' AS column_name, 'too_long' AS violation, COUNT(*) AS rows FROM films WHERE length(id) > 10
UNION ALL
SELECT 'films' AS table_name, 'title' AS column_name, 'too_long' AS violation, COUNT(*) AS rows FROM films WHERE length(title) > 200
UNION ALL
SELECT 'films' AS table_name, 'country' AS column_name, 'too_long' AS violation, COUNT(*) AS rows FROM films WHERE length(country) > 250
UNION ALL
SELECT 'films' AS table_name, 'worldwide_gross_income' AS column_name, 'too_long' AS violation, COUNT(*) AS rows FROM films WHERE length(worldwide_gross_income) > 30
UNION ALL
SELECT 'films' AS table_name, 'languages' AS column_name, 'too_long' AS violation, COUNT(*) AS rows FROM films WHERE length(languages) > 200
UNION ALL
SELECT 'films' AS table_name, 'production_company' AS column_name, 'too_long' AS violation, COUNT(*) AS rows FROM films WHERE length(production_company) > 200
UNION ALL
SELECT 'films', 'id', 'null', COUNT(*) FROM films WHERE id IS NULL
UNION ALL
SELECT 'people' AS table_name, 'id' AS column_name, 'too_long' AS violation, COUNT(*) AS rows FROM people WHERE length(id) > 10
UNION ALL
SELECT 'people' AS table_name, 'name' AS column_name, 'too_long' AS violation, COUNT(*) AS rows FROM people WHERE length(name) > 100
UNION ALL
SELECT 'people' AS table_name, 'known_for_movies' AS column_name, 'too_long' AS violation, COUNT(*) AS rows FROM people WHERE length(known_for_movies) > 100
UNION ALL
SELECT 'people', 'id', 'null', COUNT(*) FROM people WHERE id IS NULL
UNION ALL
SELECT 'people', 'name', 'null', COUNT(*) FROM people WHERE name IS NULL
UNION ALL
SELECT 'film_genres' AS table_name, 'movie_id' AS column_name, 'too_long' AS violation, COUNT(*) AS rows FROM film_genres WHERE length(movie_id) > 10
UNION ALL
SELECT 'film_genres' AS table_name, 'genre' AS column_name, 'too_long' AS violation, COUNT(*) AS rows FROM film_genres WHERE length(genre) > 50
UNION ALL
SELECT 'film_genres', 'movie_id', 'null', COUNT(*) FROM film_genres WHERE movie_id IS NULL
UNION ALL
SELECT 'film_genres', 'genre', 'null', COUNT(*) FROM film_genres WHERE genre IS NULL
UNION ALL
SELECT 'film_ratings' AS table_name, 'movie_id' AS column_name, 'too_long' AS violation, COUNT(*) AS rows FROM film_ratings WHERE length(movie_id) > 10
UNION ALL
SELECT 'film_ratings', 'movie_id', 'null', COUNT(*) FROM film_ratings WHERE movie_id IS NULL
UNION ALL
SELECT 'director_credits' AS table_name, 'movie_id' AS column_name, 'too_long' AS violation, COUNT(*) AS rows FROM director_credits WHERE length(movie_id) > 10
UNION ALL
SELECT 'director_credits' AS table_name, 'name_id' AS column_name, 'too_long' AS violation, COUNT(*) AS rows FROM director_credits WHERE length(name_id) > 10
UNION ALL
SELECT 'director_credits', 'movie_id', 'null', COUNT(*) FROM director_credits WHERE movie_id IS NULL
UNION ALL
SELECT 'director_credits', 'name_id', 'null', COUNT(*) FROM director_credits WHERE name_id IS NULL
UNION ALL
SELECT 'cast_credits' AS table_name, 'movie_id' AS column_name, 'too_long' AS violation, COUNT(*) AS rows FROM cast_credits WHERE length(movie_id) > 10
UNION ALL
SELECT 'cast_credits' AS table_name, 'name_id' AS column_name, 'too_long' AS violation, COUNT(*) AS rows FROM cast_credits WHERE length(name_id) > 10
UNION ALL
SELECT 'cast_credits' AS table_name, 'category' AS column_name, 'too_long' AS violation, COUNT(*) AS rows FROM cast_credits WHERE length(category) > 10
UNION ALL
SELECT 'cast_credits', 'movie_id', 'null', COUNT(*) FROM cast_credits WHERE movie_id IS NULL
UNION ALL
SELECT 'cast_credits', 'name_id', 'null', COUNT(*) FROM cast_credits WHERE name_id IS NULL
UNION ALL
SELECT 'cast_credits', 'category', 'null', COUNT(*) FROM cast_credits WHERE category IS NULL
) WHERE rows > 0
