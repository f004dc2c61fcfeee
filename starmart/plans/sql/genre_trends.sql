WITH dated AS (
    SELECT id, min(year) AS year FROM films
    WHERE id IN (SELECT movie_id FROM film_genres WHERE genre IS NOT NULL)
    GROUP BY id HAVING count(DISTINCT year) = 1
), scores AS (
    SELECT movie_id, avg(DISTINCT avg_rating::DOUBLE) AS score FROM film_ratings
    WHERE avg_rating BETWEEN 1 AND 10 GROUP BY movie_id
), linked AS (
    SELECT DISTINCT g.genre, d.id, d.year FROM film_genres g JOIN dated d ON d.id = g.movie_id WHERE g.genre IS NOT NULL
), totals AS (
    SELECT year, count(*) AS total FROM dated GROUP BY year
), shares AS (
    SELECT g.genre, t.year, count(l.id) / any_value(t.total) AS share
    FROM (SELECT DISTINCT genre FROM linked) g
    CROSS JOIN totals t
    LEFT JOIN linked l ON l.genre = g.genre AND l.year = t.year
    GROUP BY g.genre, t.year
), share_trends AS (
    SELECT genre, CASE WHEN count(*) > 1 THEN regr_slope(share, year) END AS share_trend FROM shares GROUP BY genre
), rating_trends AS (
    SELECT l.genre, count(*) AS films,
           CASE WHEN count(DISTINCT l.year) FILTER (s.score IS NOT NULL) > 1 THEN regr_slope(s.score, l.year) END AS rating_trend
    FROM linked l LEFT JOIN scores s ON s.movie_id = l.id
    GROUP BY l.genre
)
SELECT r.genre, r.films, s.share_trend, r.rating_trend
FROM rating_trends r JOIN share_trends s ON s.genre = r.genre
