SELECT production_company, COUNT(DISTINCT id) AS films
FROM films
WHERE production_company IS NOT NULL AND production_company <> '' AND production_company <> 'NULL'
GROUP BY production_company
ORDER BY films DESC, production_company
LIMIT 20
