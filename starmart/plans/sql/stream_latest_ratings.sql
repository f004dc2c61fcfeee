WITH l AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY updated_at DESC, update_id DESC) AS rn
                 FROM (SELECT DISTINCT * FROM rating_updates)) WHERE rn = 1)
SELECT movie_id, update_id, avg_rating, total_votes, median_rating, updated_at FROM l
