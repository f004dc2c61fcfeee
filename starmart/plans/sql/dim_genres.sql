SELECT ROW_NUMBER() OVER (ORDER BY genre) AS genre_id, genre
FROM (SELECT DISTINCT genre FROM film_genres)
