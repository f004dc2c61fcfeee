WITH people_of AS (SELECT movie_id, name_id FROM director_credits UNION SELECT movie_id, name_id FROM cast_credits),
linked AS (SELECT * FROM people_of WHERE movie_id IN (SELECT id FROM films)),
genres AS (SELECT DISTINCT movie_id, genre FROM film_genres),
pairs AS (SELECT a.movie_id, b.movie_id AS related_id, count(*) AS shared_people FROM linked a JOIN linked b ON a.name_id = b.name_id AND a.movie_id <> b.movie_id GROUP BY ALL),
alike AS (SELECT a.movie_id, b.movie_id AS related_id, count(*) AS shared_genres FROM genres a JOIN genres b ON a.genre = b.genre JOIN pairs p ON p.movie_id = a.movie_id AND p.related_id = b.movie_id GROUP BY ALL),
ranked AS (
  SELECT p.movie_id, row_number() OVER (PARTITION BY p.movie_id ORDER BY shared_people DESC, coalesce(shared_genres, 0) DESC, p.related_id) AS rank,
    p.related_id, shared_people, coalesce(shared_genres, 0) AS shared_genres
  FROM pairs p LEFT JOIN alike g ON g.movie_id = p.movie_id AND g.related_id = p.related_id)
SELECT * FROM ranked WHERE rank <= 5
