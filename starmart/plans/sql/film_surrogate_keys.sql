SELECT ROW_NUMBER() OVER (ORDER BY id) AS film_key, id AS movie_id
FROM (SELECT DISTINCT id FROM films)
