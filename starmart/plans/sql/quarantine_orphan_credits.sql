WITH c AS (
  SELECT 'director' AS credit, movie_id, name_id, CAST(NULL AS VARCHAR) AS category FROM director_credits
  UNION ALL SELECT 'cast', movie_id, name_id, category FROM cast_credits),
x AS (SELECT *, movie_id IN (SELECT id FROM films) AS fok, name_id IN (SELECT id FROM people) AS pok FROM c)
SELECT credit, movie_id, name_id, category, fok AND pok AS ok,
       CASE WHEN fok AND pok THEN NULL ELSE concat_ws(',', CASE WHEN NOT fok THEN 'film' END, CASE WHEN NOT pok THEN 'person' END) END AS reason
FROM x
