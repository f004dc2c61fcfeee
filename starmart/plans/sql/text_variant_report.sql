WITH v AS (
  SELECT 'genre' AS column_name, genre AS value FROM film_genres
  UNION ALL SELECT 'category', category FROM cast_credits)
SELECT column_name, lower(trim(value)) AS normal_form, list_sort(list(DISTINCT value)) AS spellings, COUNT(*) AS rows
FROM v GROUP BY 1, 2 HAVING COUNT(DISTINCT value) >= 2
