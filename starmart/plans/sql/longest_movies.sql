-- the five longest distinct film rows with a known duration
SELECT title, duration
FROM (SELECT DISTINCT * FROM films) m
WHERE duration IS NOT NULL
ORDER BY duration DESC, title ASC NULLS LAST
LIMIT 5
