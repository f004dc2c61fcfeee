-- size of the literal fact build (genre-name join, person-id joins), from per-film factors
WITH dg AS (SELECT genre FROM film_genres),
dd AS (SELECT DISTINCT id AS director_id, name, date_of_birth, height FROM people WHERE id IN (SELECT name_id FROM director_credits)),
dr AS (SELECT DISTINCT p.id AS role_id, c.category, p.name, p.date_of_birth, p.height FROM people p JOIN cast_credits c ON p.id = c.name_id),
f1 AS (SELECT id AS movie_id, COUNT(*) AS f1 FROM films GROUP BY id),
f2 AS (SELECT g.movie_id, SUM(n) AS f2 FROM film_genres g JOIN (SELECT genre, COUNT(*) AS n FROM dg GROUP BY genre) c USING (genre) GROUP BY g.movie_id),
f3 AS (SELECT dm.movie_id, SUM(coalesce(c.n, 1)) AS f3 FROM director_credits dm LEFT JOIN (SELECT director_id, COUNT(*) AS n FROM dd GROUP BY director_id) c ON dm.name_id = c.director_id GROUP BY dm.movie_id),
f4 AS (SELECT rm.movie_id, SUM(coalesce(c.n, 1)) AS f4 FROM cast_credits rm LEFT JOIN (SELECT role_id, COUNT(*) AS n FROM dr GROUP BY role_id) c ON rm.name_id = c.role_id GROUP BY rm.movie_id)
SELECT COUNT(*) AS rating_rows,
       CAST(SUM(CAST(coalesce(f1, 1) AS HUGEINT) * coalesce(f2, 1) * coalesce(f3, 1) * coalesce(f4, 1)) AS DECIMAL(38,0)) AS fact_rows
FROM film_ratings r LEFT JOIN f1 USING (movie_id) LEFT JOIN f2 USING (movie_id) LEFT JOIN f3 USING (movie_id) LEFT JOIN f4 USING (movie_id)
