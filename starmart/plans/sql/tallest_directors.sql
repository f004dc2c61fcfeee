-- tallest distinct (name, height) pairs among people with a directing credit
SELECT DISTINCT name, height
FROM people
WHERE id IN (SELECT name_id FROM director_credits) AND height IS NOT NULL
ORDER BY height DESC, name ASC
LIMIT 10
