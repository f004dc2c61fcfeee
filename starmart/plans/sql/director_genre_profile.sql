WITH directed AS (
    SELECT DISTINCT name_id AS director_id, movie_id
    FROM director_credits
    WHERE name_id IN (SELECT id FROM people)
      AND movie_id IN (SELECT id FROM films)
      AND movie_id IN (SELECT movie_id FROM film_ratings)
), totals AS (
    SELECT director_id, count(*) AS total FROM directed GROUP BY director_id
)
SELECT d.director_id, g.genre, count(DISTINCT d.movie_id) AS films, count(DISTINCT d.movie_id) / any_value(t.total) AS share
FROM directed d
JOIN film_genres g ON g.movie_id = d.movie_id
JOIN totals t ON t.director_id = d.director_id
WHERE g.genre IS NOT NULL
GROUP BY d.director_id, g.genre
