SELECT CAST(floor(avg_rating) AS BIGINT) AS band, median_rating, COUNT(*) AS rows,
       AVG(CAST(total_votes AS DOUBLE)) AS mean_votes
FROM (SELECT DISTINCT * FROM film_ratings WHERE avg_rating IS NOT NULL)
GROUP BY 1, 2
