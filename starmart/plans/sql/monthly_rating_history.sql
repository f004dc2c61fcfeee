WITH snapshots AS (
    SELECT DISTINCT * FROM rating_updates
), films_seen AS (
    SELECT movie_id, date_trunc('month', min(updated_at)) AS first_month FROM snapshots GROUP BY movie_id
), months AS (
    SELECT f.movie_id, unnest(generate_series(
        f.first_month::TIMESTAMP, (SELECT date_trunc('month', max(updated_at)) FROM snapshots)::TIMESTAMP, INTERVAL 1 MONTH
    )) AS month
    FROM films_seen f
), ranked AS (
    SELECT m.movie_id, m.month, s.avg_rating, s.total_votes, s.median_rating,
           count(*) FILTER (s.updated_at::TIMESTAMP >= m.month) OVER (PARTITION BY m.movie_id, m.month) AS snapshots,
           row_number() OVER (PARTITION BY m.movie_id, m.month ORDER BY s.updated_at DESC, s.update_id DESC) AS place
    FROM months m
    JOIN snapshots s ON s.movie_id = m.movie_id AND s.updated_at::TIMESTAMP < m.month + INTERVAL 1 MONTH
)
SELECT movie_id, month::DATE AS month, avg_rating, total_votes, median_rating, snapshots
FROM ranked WHERE place = 1
