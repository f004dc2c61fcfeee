WITH pf AS (
  SELECT movie_id, AVG(DISTINCT CAST(avg_rating AS DOUBLE)) AS rating, MAX(total_votes) AS votes
  FROM film_ratings GROUP BY movie_id),
c AS (SELECT DISTINCT movie_id, name_id AS director_id FROM director_credits),
s AS (SELECT c.director_id, COUNT(*) AS films, COUNT(pf.rating) AS rated_films, AVG(pf.rating) AS mean_rating,
             SUM(pf.votes) AS total_votes
      FROM c LEFT JOIN pf ON c.movie_id = pf.movie_id GROUP BY c.director_id),
n AS (SELECT id, MIN(name) AS name FROM people GROUP BY id)
SELECT s.director_id, n.name, s.films, s.rated_films, s.mean_rating, CAST(s.total_votes AS BIGINT) AS total_votes
FROM s LEFT JOIN n ON s.director_id = n.id
