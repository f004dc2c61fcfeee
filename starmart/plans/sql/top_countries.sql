-- film rows per country value (lists unsplit, null a group), top 5
SELECT country, COUNT(*) AS movie_count
FROM (SELECT DISTINCT * FROM films) m
GROUP BY country
ORDER BY movie_count DESC, country ASC NULLS LAST
LIMIT 5
