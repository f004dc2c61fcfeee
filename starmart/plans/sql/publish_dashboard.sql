-- the five dashboard charts as ranked (label, value) rows
SELECT 'top_countries' AS chart, CAST(ROW_NUMBER() OVER (ORDER BY movie_count DESC, country ASC NULLS LAST) AS BIGINT) AS rank,
       CAST(country AS VARCHAR) AS label, CAST(movie_count AS BIGINT) AS value
FROM (
SELECT country, COUNT(*) AS movie_count
FROM (SELECT DISTINCT * FROM films) m
GROUP BY country
ORDER BY movie_count DESC, country ASC NULLS LAST
LIMIT 5
)
UNION ALL
SELECT 'longest_movies' AS chart, CAST(ROW_NUMBER() OVER (ORDER BY duration DESC, title ASC NULLS LAST) AS BIGINT) AS rank,
       CAST(title AS VARCHAR) AS label, CAST(duration AS BIGINT) AS value
FROM (
SELECT title, duration
FROM (SELECT DISTINCT * FROM films) m
WHERE duration IS NOT NULL
ORDER BY duration DESC, title ASC NULLS LAST
LIMIT 5
)
UNION ALL
SELECT 'top_grossing_usd' AS chart, CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, title ASC NULLS LAST) AS BIGINT) AS rank,
       CAST(title AS VARCHAR) AS label, CAST(revenue AS BIGINT) AS value
FROM (
WITH m AS (SELECT DISTINCT * FROM films),
p AS (SELECT *, replace(replace(worldwide_gross_income, '$ ', ''), ' ', '') AS digits FROM m),
v AS (
  SELECT *, CASE WHEN worldwide_gross_income LIKE '$%' AND worldwide_gross_income NOT LIKE '%NULL%'
                  AND regexp_full_match(digits, '[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(round(TRY_CAST(digits AS DECIMAL(38,10)), 0) AS BIGINT) END AS revenue
  FROM p),
u AS (
  SELECT *, CASE WHEN worldwide_gross_income IS NULL OR worldwide_gross_income = '' OR worldwide_gross_income LIKE '%NULL%' THEN 'missing'
                 WHEN worldwide_gross_income NOT LIKE '$%' THEN 'other_currency'
                 WHEN revenue IS NOT NULL THEN 'usd' ELSE 'unparsable' END AS status
  FROM v)

SELECT title, revenue FROM u WHERE status = 'usd'
ORDER BY revenue DESC, title ASC NULLS LAST
LIMIT 10
)
UNION ALL
SELECT 'tallest_directors' AS chart, CAST(ROW_NUMBER() OVER (ORDER BY height DESC, name ASC NULLS LAST) AS BIGINT) AS rank,
       CAST(name AS VARCHAR) AS label, CAST(height AS BIGINT) AS value
FROM (
SELECT DISTINCT name, height
FROM people
WHERE id IN (SELECT name_id FROM director_credits) AND height IS NOT NULL
ORDER BY height DESC, name ASC
LIMIT 10
)
UNION ALL
SELECT 'most_prolific_directors' AS chart, CAST(ROW_NUMBER() OVER (ORDER BY movie_count DESC, name ASC NULLS LAST) AS BIGINT) AS rank,
       CAST(name AS VARCHAR) AS label, CAST(movie_count AS BIGINT) AS value
FROM (
SELECT p.name, COUNT(DISTINCT dc.movie_id) AS movie_count
FROM director_credits dc
JOIN (SELECT DISTINCT id, name FROM people) p ON p.id = dc.name_id
WHERE dc.movie_id IN (SELECT id FROM films) AND dc.movie_id IN (SELECT movie_id FROM film_ratings)
GROUP BY p.name
ORDER BY movie_count DESC, p.name ASC
LIMIT 5
)
