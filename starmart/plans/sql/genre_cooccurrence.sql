WITH g AS (SELECT DISTINCT movie_id, genre FROM film_genres)
SELECT a.genre AS genre_a, b.genre AS genre_b, COUNT(*) AS films
FROM g a JOIN g b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
