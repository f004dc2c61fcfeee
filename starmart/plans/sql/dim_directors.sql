SELECT DISTINCT id AS director_id, name, date_of_birth, height
FROM people
WHERE id IN (SELECT name_id FROM director_credits)
