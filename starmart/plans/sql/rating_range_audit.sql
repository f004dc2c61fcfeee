SELECT movie_id, avg_rating, total_votes, median_rating,
       concat_ws(',', CASE WHEN avg_rating < 1 OR avg_rating > 10 THEN 'avg_rating' END,
                      CASE WHEN median_rating < 1 OR median_rating > 10 THEN 'median_rating' END,
                      CASE WHEN total_votes < 0 THEN 'total_votes' END) AS issue
FROM (SELECT DISTINCT * FROM film_ratings)
WHERE avg_rating < 1 OR avg_rating > 10 OR median_rating < 1 OR median_rating > 10 OR total_votes < 0
