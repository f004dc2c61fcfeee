WITH l AS (
  SELECT id, list_filter(list_transform(string_split(languages, ','), lambda x: trim(x)), lambda x: x <> '') AS lst
  FROM films WHERE languages IS NOT NULL),
u AS (SELECT id, unnest(lst) AS language, lst[1] AS first_item FROM l)
SELECT language, COUNT(DISTINCT id) AS films,
       COUNT(DISTINCT CASE WHEN language = first_item THEN id END) AS first_language_films
FROM u GROUP BY language
