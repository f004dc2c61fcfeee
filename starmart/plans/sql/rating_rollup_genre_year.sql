WITH fr AS (
  SELECT movie_id, AVG(CAST(avg_rating AS DOUBLE)) AS rating
  FROM (SELECT DISTINCT movie_id, avg_rating FROM film_ratings WHERE avg_rating IS NOT NULL)
  GROUP BY movie_id),
y AS (SELECT id, MAX(year) AS year FROM films GROUP BY id
      HAVING COUNT(DISTINCT year) + MAX(CASE WHEN year IS NULL THEN 1 ELSE 0 END) = 1),
l AS (SELECT DISTINCT g.genre, g.movie_id, y.year, fr.rating
      FROM film_genres g JOIN fr ON g.movie_id = fr.movie_id JOIN y ON g.movie_id = y.id)
SELECT 'genre_year' AS level, genre, year, COUNT(*) AS films, AVG(rating) AS mean_rating FROM l GROUP BY genre, year
UNION ALL
SELECT 'genre', genre, CAST(NULL AS BIGINT), COUNT(*), AVG(rating) FROM l GROUP BY genre
UNION ALL
SELECT 'total', CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), COUNT(*), AVG(rating) FROM (SELECT DISTINCT movie_id, rating FROM l)
