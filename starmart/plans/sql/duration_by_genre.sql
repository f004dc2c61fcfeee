WITH v AS (SELECT DISTINCT id, duration FROM films WHERE duration IS NOT NULL),
g AS (SELECT DISTINCT movie_id, genre FROM film_genres),
x AS (SELECT g.genre, v.id, v.duration FROM g JOIN v ON g.movie_id = v.id),
o AS (SELECT genre, duration, ROW_NUMBER() OVER (PARTITION BY genre ORDER BY duration) AS pos, COUNT(*) OVER (PARTITION BY genre) AS n FROM x)
SELECT genre, COUNT(DISTINCT id) AS films, MIN(duration) AS min_minutes, MAX(duration) AS max_minutes,
       AVG(CAST(duration AS DOUBLE)) AS mean_minutes,
       (SELECT o.duration FROM o WHERE o.genre = x.genre AND o.pos = CAST(ceil(o.n / 2.0) AS BIGINT)) AS median_minutes
FROM x GROUP BY genre
