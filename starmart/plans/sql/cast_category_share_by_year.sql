WITH y AS (SELECT id, MAX(year) AS year FROM films GROUP BY id HAVING COUNT(DISTINCT year) = 1),
c AS (SELECT DISTINCT movie_id, name_id, category FROM cast_credits),
k AS (SELECT y.year, lower(trim(c.category)) AS kind FROM c JOIN y ON c.movie_id = y.id)
SELECT year,
       COUNT(*) FILTER (WHERE kind = 'actor') AS actors,
       COUNT(*) FILTER (WHERE kind = 'actress') AS actresses,
       CAST(COUNT(*) FILTER (WHERE kind = 'actress') AS DOUBLE) / COUNT(*) AS actress_share
FROM k WHERE kind IN ('actor', 'actress')
GROUP BY year
