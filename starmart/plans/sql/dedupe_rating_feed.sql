SELECT DISTINCT * FROM rating_updates
