WITH f AS (SELECT DISTINCT id, year FROM films WHERE year IS NOT NULL),
c AS (SELECT DISTINCT movie_id, name_id FROM director_credits)
SELECT c.name_id AS director_id, MIN(f.year) AS first_year, MAX(f.year) AS last_year,
       COUNT(DISTINCT f.year) AS active_years, COUNT(DISTINCT c.movie_id) AS films
FROM c JOIN f ON c.movie_id = f.id
GROUP BY c.name_id
