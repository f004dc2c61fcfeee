WITH d AS (SELECT DISTINCT movie_id, name_id AS director_id FROM director_credits),
c AS (SELECT DISTINCT movie_id, name_id AS cast_id FROM cast_credits)
SELECT director_id, cast_id, COUNT(*) AS films
FROM d JOIN c USING (movie_id)
WHERE director_id <> cast_id
GROUP BY director_id, cast_id
ORDER BY films DESC, director_id, cast_id
LIMIT 50
