SELECT country, COUNT(DISTINCT id) AS films
FROM (SELECT id, trim(unnest(string_split(country, ','))) AS country FROM films WHERE country IS NOT NULL)
WHERE country <> ''
GROUP BY country
