WITH k AS (
  SELECT lower(nfc_normalize(trim(regexp_replace(title, '\s+', ' ', 'g')))) AS title_key, id, year
  FROM films WHERE title IS NOT NULL)
SELECT title_key, list_sort(list(DISTINCT id)) AS movie_ids,
       coalesce(list_sort(list(DISTINCT year) FILTER (WHERE year IS NOT NULL)), []) AS years
FROM k GROUP BY title_key HAVING COUNT(DISTINCT id) >= 2
