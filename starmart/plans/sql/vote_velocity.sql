WITH s AS (SELECT DISTINCT * FROM rating_updates),
w AS (SELECT *, lag(total_votes) OVER (PARTITION BY movie_id ORDER BY updated_at, update_id) AS pv,
             lag(updated_at) OVER (PARTITION BY movie_id ORDER BY updated_at, update_id) AS pt FROM s)
SELECT update_id, movie_id, updated_at, total_votes - pv AS vote_gain,
       CASE WHEN pt IS NOT NULL THEN CAST(floor((epoch_us(updated_at) - epoch_us(pt)) / 1000000) AS BIGINT) END AS seconds
FROM w
