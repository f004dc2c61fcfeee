WITH genres AS (SELECT row_number() OVER (ORDER BY genre) AS genre_id, genre FROM film_genres),
directors AS (SELECT DISTINCT id, name, date_of_birth, height FROM people WHERE id IN (SELECT name_id FROM director_credits)),
roles AS (SELECT DISTINCT p.id, c.category, p.name, p.date_of_birth, p.height FROM people p JOIN cast_credits c ON c.name_id = p.id),
numbered AS (
  SELECT row_number() OVER (ORDER BY r.movie_id, g.genre_id NULLS LAST, d.id NULLS LAST, o.id NULLS LAST, f.date_published NULLS LAST, r.avg_rating NULLS LAST) AS rating_id,
    r.avg_rating AS rating, g.genre_id, f.id AS movie_id, f.date_published, d.id AS director_id, o.id AS role_id
  FROM film_ratings r LEFT JOIN films f ON f.id = r.movie_id
  LEFT JOIN film_genres l ON l.movie_id = r.movie_id LEFT JOIN genres g ON g.genre = l.genre
  LEFT JOIN director_credits dc ON dc.movie_id = r.movie_id LEFT JOIN directors d ON d.id = dc.name_id
  LEFT JOIN cast_credits cc ON cc.movie_id = r.movie_id LEFT JOIN roles o ON o.id = cc.name_id)
SELECT * FROM numbered WHERE rating_id BETWEEN {first} AND {last}
