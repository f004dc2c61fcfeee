SELECT 'film_genres.movie_id' AS child, movie_id AS value, COUNT(*) AS rows FROM film_genres
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM films WHERE id IS NOT NULL) GROUP BY movie_id
UNION ALL
SELECT 'film_ratings.movie_id' AS child, movie_id AS value, COUNT(*) AS rows FROM film_ratings
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM films WHERE id IS NOT NULL) GROUP BY movie_id
UNION ALL
SELECT 'director_credits.movie_id' AS child, movie_id AS value, COUNT(*) AS rows FROM director_credits
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM films WHERE id IS NOT NULL) GROUP BY movie_id
UNION ALL
SELECT 'cast_credits.movie_id' AS child, movie_id AS value, COUNT(*) AS rows FROM cast_credits
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM films WHERE id IS NOT NULL) GROUP BY movie_id
UNION ALL
SELECT 'rating_updates.movie_id' AS child, movie_id AS value, COUNT(*) AS rows FROM rating_updates
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM films WHERE id IS NOT NULL) GROUP BY movie_id
UNION ALL
SELECT 'director_credits.name_id' AS child, name_id AS value, COUNT(*) AS rows FROM director_credits
WHERE name_id IS NOT NULL AND name_id NOT IN (SELECT id FROM people WHERE id IS NOT NULL) GROUP BY name_id
UNION ALL
SELECT 'cast_credits.name_id' AS child, name_id AS value, COUNT(*) AS rows FROM cast_credits
WHERE name_id IS NOT NULL AND name_id NOT IN (SELECT id FROM people WHERE id IS NOT NULL) GROUP BY name_id
