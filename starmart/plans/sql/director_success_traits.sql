WITH scores AS (
    SELECT movie_id, avg(DISTINCT avg_rating::DOUBLE) AS score FROM film_ratings
    WHERE avg_rating BETWEEN 1 AND 10 GROUP BY movie_id
), credits AS (
    SELECT DISTINCT name_id, movie_id FROM director_credits
), success AS (
    SELECT c.name_id, avg(s.score) AS success, count(*) AS films
    FROM credits c LEFT JOIN scores s ON s.movie_id = c.movie_id
    GROUP BY c.name_id HAVING count(s.score) > 0
), genres AS (
    SELECT c.name_id, count(DISTINCT g.genre) AS genres
    FROM credits c JOIN film_genres g ON g.movie_id = c.movie_id GROUP BY c.name_id
), heights AS (
    SELECT id, min(height) AS height FROM people GROUP BY id HAVING count(DISTINCT height) = 1
), births AS (
    SELECT id, year(min(date_of_birth)) AS birth_year FROM people GROUP BY id HAVING count(DISTINCT date_of_birth) = 1
), traits AS (
    SELECT 'height' AS trait, success, height::DOUBLE AS value FROM success LEFT JOIN heights ON id = name_id
    UNION ALL
    SELECT 'birth_year', success, birth_year FROM success LEFT JOIN births ON id = name_id
    UNION ALL
    SELECT 'films', success, films FROM success
    UNION ALL
    SELECT 'genres', success, coalesce(genres, 0) FROM success LEFT JOIN genres USING (name_id)
)
SELECT trait, count(value) AS directors,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT success) FILTER (value IS NOT NULL) > 1
            THEN corr(success, value) END AS correlation
FROM traits GROUP BY trait
