SELECT movie_id, (DATE '1970-01-01' + CAST(floor(epoch_us(updated_at) / 86400000000) AS INTEGER)) AS day, COUNT(*) AS snapshots,
       MAX(total_votes) AS max_votes, MIN(avg_rating) AS min_rating, MAX(avg_rating) AS max_rating
FROM (SELECT DISTINCT * FROM rating_updates)
GROUP BY 1, 2
