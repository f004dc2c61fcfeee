WITH f AS (SELECT DISTINCT id AS movie_id FROM films),
x AS (SELECT movie_id,
             movie_id IN (SELECT movie_id FROM film_genres) AS has_genre,
             movie_id IN (SELECT movie_id FROM director_credits) AS has_director,
             movie_id IN (SELECT movie_id FROM cast_credits) AS has_cast,
             movie_id IN (SELECT movie_id FROM film_ratings) AS has_rating
      FROM f)
SELECT * FROM x WHERE NOT (has_genre AND has_director AND has_cast AND has_rating)
