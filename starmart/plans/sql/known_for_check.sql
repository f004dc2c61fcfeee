WITH i AS (
  SELECT DISTINCT id AS person_id, trim(unnest(string_split(known_for_movies, ','))) AS movie_id
  FROM people WHERE known_for_movies IS NOT NULL),
cr AS (SELECT name_id, movie_id FROM director_credits UNION SELECT name_id, movie_id FROM cast_credits)
SELECT i.person_id, i.movie_id,
       i.movie_id IN (SELECT id FROM films) AS in_catalogue,
       EXISTS (SELECT 1 FROM cr WHERE cr.name_id = i.person_id AND cr.movie_id = i.movie_id) AS credited
FROM i WHERE i.movie_id <> ''
