WITH e AS (
  SELECT DISTINCT * FROM rating_updates
  WHERE updated_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ingested_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY updated_at DESC, update_id DESC) AS rn FROM e)
SELECT movie_id, update_id, avg_rating, total_votes, updated_at FROM r WHERE rn = 1
