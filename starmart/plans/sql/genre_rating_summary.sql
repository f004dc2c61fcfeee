WITH fr AS (
  SELECT movie_id, AVG(CAST(avg_rating AS DOUBLE)) AS rating
  FROM (SELECT DISTINCT movie_id, avg_rating FROM film_ratings WHERE avg_rating IS NOT NULL)
  GROUP BY movie_id)
SELECT g.genre, COUNT(*) AS films, AVG(fr.rating) AS mean_rating, MAX(fr.rating) AS max_rating
FROM (SELECT DISTINCT movie_id, genre FROM film_genres) g JOIN fr ON g.movie_id = fr.movie_id
GROUP BY g.genre
