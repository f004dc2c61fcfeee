WITH b AS (
  SELECT movie_id, MAX(avg_rating) AS avg_rating, MAX(total_votes) AS total_votes
  FROM film_ratings GROUP BY movie_id HAVING MAX(avg_rating) IS NOT NULL),
l AS (SELECT DISTINCT g.genre, g.movie_id, b.avg_rating, b.total_votes FROM film_genres g JOIN b ON g.movie_id = b.movie_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY genre ORDER BY avg_rating DESC, total_votes DESC NULLS LAST, movie_id ASC) AS rank FROM l)
SELECT genre, CAST(rank AS BIGINT) AS rank, movie_id, avg_rating FROM r WHERE rank <= 3
