WITH b AS (SELECT id, MIN(date_of_birth) AS dob FROM people WHERE date_of_birth IS NOT NULL
           GROUP BY id HAVING COUNT(DISTINCT date_of_birth) = 1),
r AS (SELECT id, MIN(date_published) AS rel FROM films WHERE date_published IS NOT NULL
      GROUP BY id HAVING COUNT(DISTINCT date_published) = 1),
c AS (SELECT DISTINCT movie_id, name_id FROM director_credits),
x AS (SELECT c.movie_id, c.name_id, b.dob, r.rel,
             month(r.rel) * 100 + day(r.rel) AS mdr, month(b.dob) * 100 + day(b.dob) AS mdb
      FROM c JOIN r ON c.movie_id = r.id JOIN b ON c.name_id = b.id)
SELECT movie_id, name_id AS director_id, dob AS date_of_birth, rel AS date_published,
       CAST(year(rel) - year(dob) - CASE WHEN mdr < mdb THEN 1 ELSE 0 END AS BIGINT) AS age_years
FROM x
