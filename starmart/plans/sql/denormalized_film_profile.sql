WITH base AS (SELECT id AS movie_id, MIN(title) AS title, MAX(year) AS year FROM films GROUP BY id),
g AS (SELECT movie_id, list_sort(list(DISTINCT genre)) AS genres FROM film_genres GROUP BY movie_id),
d AS (SELECT dc.movie_id, list_sort(list(DISTINCT p.name)) AS directors
      FROM director_credits dc JOIN people p ON p.id = dc.name_id GROUP BY dc.movie_id),
c AS (SELECT movie_id, COUNT(DISTINCT name_id) AS cast_size FROM cast_credits GROUP BY movie_id),
r AS (SELECT movie_id, MAX(avg_rating) AS avg_rating, MAX(total_votes) AS total_votes FROM film_ratings GROUP BY movie_id)
SELECT base.movie_id, base.title, base.year, coalesce(g.genres, []) AS genres, coalesce(d.directors, []) AS directors,
       coalesce(c.cast_size, 0) AS cast_size, r.avg_rating, r.total_votes
FROM base LEFT JOIN g USING (movie_id) LEFT JOIN d USING (movie_id) LEFT JOIN c USING (movie_id) LEFT JOIN r USING (movie_id)
