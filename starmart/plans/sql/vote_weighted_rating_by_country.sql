WITH b AS (
  SELECT movie_id, MAX(avg_rating) AS r, MAX(total_votes) AS w FROM film_ratings GROUP BY movie_id
  HAVING MAX(avg_rating) IS NOT NULL AND MAX(total_votes) IS NOT NULL),
c AS (SELECT DISTINCT id, country FROM (SELECT id, trim(unnest(string_split(country, ','))) AS country FROM films WHERE country IS NOT NULL) WHERE country <> '')
SELECT c.country, COUNT(*) AS films, CAST(SUM(b.w) AS BIGINT) AS votes,
       CAST(SUM(b.r * b.w) AS DOUBLE) / NULLIF(SUM(b.w), 0) AS weighted_rating
FROM c JOIN b ON c.id = b.movie_id
GROUP BY c.country
