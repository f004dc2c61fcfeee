WITH t AS (SELECT id, MIN(title) AS title FROM films GROUP BY id),
c AS (SELECT DISTINCT * FROM film_ratings WHERE avg_rating IS NOT NULL AND total_votes >= 10000)
SELECT c.movie_id, t.title, c.avg_rating, c.total_votes
FROM c JOIN t ON c.movie_id = t.id
ORDER BY c.avg_rating DESC, c.total_votes DESC, c.movie_id ASC
LIMIT 20
