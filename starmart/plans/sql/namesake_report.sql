WITH p AS (
  SELECT DISTINCT nfc_normalize(lower(regexp_replace(trim(name), ' {2,}', ' ', 'g'))) AS name_key, id, name FROM people),
k AS (SELECT name_key FROM p GROUP BY name_key HAVING COUNT(DISTINCT id) >= 2),
e AS (SELECT name_key, MAX(c) >= 2 AS exact_collisions FROM (SELECT name_key, name, COUNT(DISTINCT id) AS c FROM p GROUP BY 1, 2) GROUP BY 1)
SELECT p.name_key, list_sort(list(DISTINCT p.id)) AS person_ids, COUNT(DISTINCT p.name) AS spellings, e.exact_collisions
FROM p JOIN k USING (name_key) JOIN e USING (name_key)
GROUP BY p.name_key, e.exact_collisions
