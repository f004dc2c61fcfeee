WITH s AS (SELECT DISTINCT * FROM rating_updates),
w AS (SELECT movie_id, updated_at, update_id,
             CASE WHEN lag(updated_at) OVER (PARTITION BY movie_id ORDER BY updated_at, update_id) IS NULL
                    OR epoch_us(updated_at) - epoch_us(lag(updated_at) OVER (PARTITION BY movie_id ORDER BY updated_at, update_id)) > 21600000000
                  THEN 1 ELSE 0 END AS starts
      FROM s),
b AS (SELECT *, SUM(starts) OVER (PARTITION BY movie_id ORDER BY updated_at, update_id ROWS UNBOUNDED PRECEDING) AS burst FROM w)
SELECT movie_id, MIN(updated_at) AS burst_start, MAX(updated_at) AS burst_end, COUNT(*) AS snapshots
FROM b GROUP BY movie_id, burst
