WITH f AS (SELECT name_id AS person_id, COUNT(DISTINCT movie_id) AS films FROM cast_credits GROUP BY 1),
n AS (SELECT id, MIN(name) AS name FROM people GROUP BY id)
SELECT f.person_id, n.name, f.films
FROM f LEFT JOIN n ON f.person_id = n.id
ORDER BY f.films DESC, f.person_id
LIMIT 20
