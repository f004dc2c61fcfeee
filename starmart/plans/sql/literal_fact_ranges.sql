WITH genres AS (SELECT genre, count(*) AS n FROM film_genres GROUP BY genre),
directors AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT id, name, date_of_birth, height FROM people WHERE id IN (SELECT name_id FROM director_credits)) GROUP BY id),
roles AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT p.id, c.category, p.name, p.date_of_birth, p.height FROM people p JOIN cast_credits c ON c.name_id = p.id) GROUP BY id),
sized AS (
  SELECT r.movie_id, count(*)
    * coalesce((SELECT count(*) FROM films f WHERE f.id = r.movie_id HAVING count(*) > 0), 1)
    * coalesce((SELECT sum(g.n) FROM film_genres l JOIN genres g USING (genre) WHERE l.movie_id = r.movie_id), 1)
    * coalesce((SELECT sum(coalesce(d.n, 1)) FROM director_credits c LEFT JOIN directors d ON d.id = c.name_id WHERE c.movie_id = r.movie_id), 1)
    * coalesce((SELECT sum(coalesce(o.n, 1)) FROM cast_credits c LEFT JOIN roles o ON o.id = c.name_id WHERE c.movie_id = r.movie_id), 1) AS row_count
  FROM film_ratings r GROUP BY r.movie_id)
SELECT movie_id, CAST(sum(row_count) OVER (ORDER BY movie_id) - row_count + 1 AS BIGINT) AS first_rating_id,
  CAST(sum(row_count) OVER (ORDER BY movie_id) AS BIGINT) AS last_rating_id, CAST(row_count AS BIGINT) AS row_count
FROM sized
