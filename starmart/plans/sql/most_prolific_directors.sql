-- director names by distinct catalogued, rated films
SELECT p.name, COUNT(DISTINCT dc.movie_id) AS movie_count
FROM director_credits dc
JOIN (SELECT DISTINCT id, name FROM people) p ON p.id = dc.name_id
WHERE dc.movie_id IN (SELECT id FROM films) AND dc.movie_id IN (SELECT movie_id FROM film_ratings)
GROUP BY p.name
ORDER BY movie_count DESC, p.name ASC
LIMIT 5
