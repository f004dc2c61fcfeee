-- row counts of the six mart tables
SELECT 'dim_movies' AS table_name, COUNT(*) AS row_count FROM (
SELECT DISTINCT id AS movie_id, title, year, date_published, duration, country,
       worldwide_gross_income, languages, production_company
FROM films
)
UNION ALL
SELECT 'dim_directors' AS table_name, COUNT(*) AS row_count FROM (
SELECT DISTINCT id AS director_id, name, date_of_birth, height
FROM people
WHERE id IN (SELECT name_id FROM director_credits)
)
UNION ALL
SELECT 'dim_genres' AS table_name, COUNT(*) AS row_count FROM (
SELECT ROW_NUMBER() OVER (ORDER BY genre) AS genre_id, genre
FROM (SELECT DISTINCT genre FROM film_genres)
)
UNION ALL
SELECT 'dim_roles' AS table_name, COUNT(*) AS row_count FROM (
SELECT DISTINCT p.id AS role_id, c.category AS role_name, p.name AS actor_name, p.date_of_birth, p.height
FROM people p JOIN cast_credits c ON p.id = c.name_id
)
UNION ALL
SELECT 'dim_date' AS table_name, COUNT(*) AS row_count FROM (
SELECT DISTINCT date_published AS date_id,
       CAST(day(date_published) AS BIGINT) AS day,
       CAST(month(date_published) AS BIGINT) AS month,
       CAST(year(date_published) AS BIGINT) AS year
FROM films
WHERE date_published IS NOT NULL
)
UNION ALL
SELECT 'fact_ratings' AS table_name, COUNT(*) AS row_count FROM (
WITH dg AS (SELECT ROW_NUMBER() OVER (ORDER BY genre) AS genre_id, genre FROM (SELECT DISTINCT genre FROM film_genres)),
r AS (SELECT DISTINCT movie_id AS f, avg_rating AS rating FROM film_ratings),
m AS (SELECT DISTINCT id AS f, id AS mkey, date_published AS d FROM films),
g AS (SELECT DISTINCT fg.movie_id AS f, dg.genre_id FROM film_genres fg JOIN dg ON fg.genre = dg.genre),
pid AS (SELECT DISTINCT id FROM people),
dr AS (SELECT DISTINCT dc.movie_id AS f, CASE WHEN pid.id IS NOT NULL THEN dc.name_id END AS dkey
       FROM director_credits dc LEFT JOIN pid ON dc.name_id = pid.id),
cr AS (SELECT DISTINCT cc.movie_id AS f, CASE WHEN pid.id IS NOT NULL THEN cc.name_id END AS rkey
       FROM cast_credits cc LEFT JOIN pid ON cc.name_id = pid.id),
x AS (SELECT DISTINCT r.f, r.rating, g.genre_id, m.mkey, m.d, dr.dkey, cr.rkey
      FROM r LEFT JOIN m ON r.f = m.f LEFT JOIN g ON r.f = g.f LEFT JOIN dr ON r.f = dr.f LEFT JOIN cr ON r.f = cr.f)
SELECT ROW_NUMBER() OVER (ORDER BY f, genre_id NULLS LAST, dkey NULLS LAST, rkey NULLS LAST, d NULLS LAST, rating NULLS LAST) AS rating_id,
       rating, genre_id AS dim_genres_genre_id, mkey AS dim_movies_movie_id, d AS dim_date_date_id,
       dkey AS dim_directors_director_id, rkey AS dim_roles_role_id
FROM x
)
