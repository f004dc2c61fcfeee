SELECT 'films' AS table_name, CAST(SUM(n) AS BIGINT) AS total_rows, COUNT(*) AS distinct_rows,
       CAST(SUM(n) AS BIGINT) - COUNT(*) AS repeated_rows, coalesce(MAX(n), 1) AS worst_copies
FROM (SELECT COUNT(*) AS n FROM films GROUP BY id, title, year, date_published, duration, country, worldwide_gross_income, languages, production_company)
UNION ALL
SELECT 'people' AS table_name, CAST(SUM(n) AS BIGINT) AS total_rows, COUNT(*) AS distinct_rows,
       CAST(SUM(n) AS BIGINT) - COUNT(*) AS repeated_rows, coalesce(MAX(n), 1) AS worst_copies
FROM (SELECT COUNT(*) AS n FROM people GROUP BY id, name, height, date_of_birth, known_for_movies)
UNION ALL
SELECT 'film_genres' AS table_name, CAST(SUM(n) AS BIGINT) AS total_rows, COUNT(*) AS distinct_rows,
       CAST(SUM(n) AS BIGINT) - COUNT(*) AS repeated_rows, coalesce(MAX(n), 1) AS worst_copies
FROM (SELECT COUNT(*) AS n FROM film_genres GROUP BY movie_id, genre)
UNION ALL
SELECT 'film_ratings' AS table_name, CAST(SUM(n) AS BIGINT) AS total_rows, COUNT(*) AS distinct_rows,
       CAST(SUM(n) AS BIGINT) - COUNT(*) AS repeated_rows, coalesce(MAX(n), 1) AS worst_copies
FROM (SELECT COUNT(*) AS n FROM film_ratings GROUP BY movie_id, avg_rating, total_votes, median_rating)
UNION ALL
SELECT 'director_credits' AS table_name, CAST(SUM(n) AS BIGINT) AS total_rows, COUNT(*) AS distinct_rows,
       CAST(SUM(n) AS BIGINT) - COUNT(*) AS repeated_rows, coalesce(MAX(n), 1) AS worst_copies
FROM (SELECT COUNT(*) AS n FROM director_credits GROUP BY movie_id, name_id)
UNION ALL
SELECT 'cast_credits' AS table_name, CAST(SUM(n) AS BIGINT) AS total_rows, COUNT(*) AS distinct_rows,
       CAST(SUM(n) AS BIGINT) - COUNT(*) AS repeated_rows, coalesce(MAX(n), 1) AS worst_copies
FROM (SELECT COUNT(*) AS n FROM cast_credits GROUP BY movie_id, name_id, category)
UNION ALL
SELECT 'rating_updates' AS table_name, CAST(SUM(n) AS BIGINT) AS total_rows, COUNT(*) AS distinct_rows,
       CAST(SUM(n) AS BIGINT) - COUNT(*) AS repeated_rows, coalesce(MAX(n), 1) AS worst_copies
FROM (SELECT COUNT(*) AS n FROM rating_updates GROUP BY update_id, movie_id, avg_rating, total_votes, median_rating, updated_at, ingested_at)
