WITH c AS (
  SELECT year, COUNT(DISTINCT id) AS films, COUNT(DISTINCT CASE WHEN date_published IS NOT NULL THEN id END) AS dated
  FROM films GROUP BY year),
d AS (SELECT year, AVG(CAST(duration AS DOUBLE)) AS mean_duration
      FROM (SELECT DISTINCT year, id, duration FROM films WHERE duration IS NOT NULL) GROUP BY year)
SELECT c.year, c.films, c.dated, d.mean_duration
FROM c LEFT JOIN d ON c.year IS NOT DISTINCT FROM d.year
