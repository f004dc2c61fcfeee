WITH f AS (SELECT id AS movie_id, COUNT(*) AS n FROM films GROUP BY id),
r AS (SELECT movie_id, COUNT(*) AS n FROM film_ratings GROUP BY movie_id)
SELECT f.movie_id, 'unrated_film' AS side, f.n AS rows FROM f WHERE f.movie_id NOT IN (SELECT movie_id FROM r)
UNION ALL
SELECT r.movie_id, 'orphan_rating', r.n FROM r WHERE r.movie_id NOT IN (SELECT movie_id FROM f)
