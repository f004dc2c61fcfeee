SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(ingested_at) / 86400000000) AS INTEGER)) AS day, COUNT(*) AS arrived,
       COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(updated_at) > 86400000000) AS late,
       MAX(CAST(floor((epoch_us(ingested_at) - epoch_us(updated_at)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM (SELECT DISTINCT * FROM rating_updates)
GROUP BY 1
